from tillecho.cli import main

main()
