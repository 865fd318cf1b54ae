import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    write_part_file,
    write_tables,
)
from tillecho.plans import available_plans
from tillecho.sinks.loads import InputChangedError


@pytest.mark.parametrize("name", ["publish_messages", "replay_tweet_history"])
def test_rerun_processes_new_files_and_rejects_modified_files(
    spark, awkward_dir, tmp_path, name
):
    tables = generate_edge_case_tables()
    plan = available_plans()[name]
    history_tables = ["tweets", "order_lines"]
    data_dir = write_tables(
        tmp_path / "data",
        **tables
        | {table_name: tables[table_name][:50] for table_name in history_tables}
    )
    plan(spark, data_dir, tmp_path)
    for table_name in history_tables:
        write_part_file(data_dir, table_name, tables[table_name][50:], "new")
    for _ in range(2):
        result = plan(spark, data_dir, tmp_path)
    if name == "replay_tweet_history":
        assert_same_rows(
            result.select("tweet_id"),
            [(str(row["tweet_id"]),) for row in tables["tweets"]],
        )
    else:
        assert_same_rows(result, run_reference_query(awkward_dir, name))

    for table_name in history_tables:
        write_part_file(data_dir, table_name, tables[table_name][:70])
    with pytest.raises(InputChangedError):
        plan(spark, data_dir, tmp_path)
