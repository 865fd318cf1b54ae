"""The default brand rules, for companies that run support accounts on Twitter.

The catalogue is kept stable so that tags stay comparable over time, quirks included: `att` also
matches in "battery", `02` in any number, `urger` but not "burger", and the fallback keywords match
inside words. Use `brand_rule_coverage` to inspect these effects, or pass a custom rule table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillecho.functions.constants import constant_table
from tillecho.operators.brands import RULE_SCHEMA


class Rule(NamedTuple):
    """A brand and its search terms, matched as substrings, whole words or word prefixes."""

    brand: str
    substrings: Sequence[str] = ()
    words: Sequence[str] = ()
    word_starts: Sequence[str] = ()


# Support handles and brand keywords by industry. Earlier rules take precedence.
BRAND_RULES = {
    "Technology": [
        Rule(
            "Apple",
            ["applesupport"],
            ["apple", "iphone", "ipad", "macbook", "ios", "airpods"],
        ),
        Rule("Google", ["google"], ["android", "pixel"]),
        Rule(
            "Microsoft",
            ["microsofthelps", "@office", "@azuresupport"],
            ["microsoft", "office365", "excel"],
        ),
        Rule("Adobe", ["adobecare"], ["adobe", "photoshop"]),
        Rule("HP", ["hpsupport"], ["hp", "hewlett"]),
        Rule("Dell", ["dellcares"], ["dell"]),
        Rule("Dropbox", ["dropboxsupport"], ["dropbox"]),
        Rule("GoDaddy", ["godaddy"]),
        Rule("Norton", ["nortonsupport"], ["norton"]),
        Rule("Seagate", ["askseagate"], ["seagate"]),
        Rule("Yahoo", ["yahoocare"], ["yahoo"]),
        Rule("Twitter", ["twittersupport"], ["twitter"]),
        Rule("Airbnb", ["airbnb"]),
    ],
    "Banking & Financial": [
        Rule("American Express", ["askamex"], ["amex", "american express"]),
        Rule("PayPal", ["askpaypal"], ["paypal"]),
        Rule("Chase", ["chasesupport"], ["chase"]),
        Rule("Bank of America", ["bofa"], ["bank of america"]),
        Rule("Wells Fargo", ["ask_wellsfargo"], ["wells fargo"]),
        Rule("Citibank", ["askciti"], ["citi", "citibank"]),
        Rule("RBC", ["askrbc"], ["rbc"]),
    ],
    "Retail & E-commerce": [
        Rule("Amazon", ["amazon"], ["prime", "kindle", "fire~tv~stick"]),
        Rule("eBay", ["askebay"], ["ebay"]),
        Rule("Target", ["asktarget"], ["target"]),
        Rule("Walmart", ["walmart"]),
        Rule("Tesco", ["tesco"]),
        Rule("Sainsburys", ["sainsburys"], word_starts=["sainsbury"]),
        Rule("Marks & Spencer", ["marksandspencer"], ["marks & spencer", "m&s"]),
        Rule("Morrisons", ["morrisons"]),
        Rule("Nike", ["nike"]),
        Rule("Argos", ["argoshelpers"], ["argos"]),
        Rule("Newegg", ["neweggservice"], ["newegg"]),
        Rule("Kimpton", ["kimpton"]),
        Rule("IHG Hotels", ["ihgservice"], ["ihg"]),
        Rule("Hilton", ["hiltonhelp"], ["hilton"]),
    ],
    "Telecom & Internet": [
        Rule("Verizon", ["verizon"]),
        Rule("Comcast", ["comcastcares"], ["comcast", "xfinity"]),
        Rule("T-Mobile", ["tmobilehelp"], ["t-mobile", "tmobile"]),
        Rule("Sprint", ["sprintcare"], ["sprint"]),
        Rule("Spectrum", ["ask_spectrum"], ["spectrum"]),
        Rule("Cox", ["coxhelp"], ["cox"]),
        Rule("Glo", ["glocare"], ["glo", "globacom"]),
        Rule("Safaricom", ["safaricom_care"], ["safaricom"]),
        Rule("O2", ["02"], ["o2"]),
        Rule("Airtel", ["airtel_care"], ["airtel"]),
        Rule("Boost Mobile", ["boostcare"], ["boost mobile"]),
        Rule("CenturyLink", ["centurylinkhelp"], ["centurylink"]),
        Rule("AT&T", ["att"]),
        Rule("US Cellular", ["uscellularcares"], ["us cellular"]),
    ],
    "Food & Beverages": [
        Rule("Uber Eats", ["ubereats"]),
        Rule("McDonalds", ["mcdonalds"], ["mcd"]),
        Rule("Papa Johns", ["askpapajohns"], ["papa johns"]),
        Rule("Panera Bread", ["askpanera"], ["panera"]),
        Rule("Dunkin", ["dunkindonuts"], ["dunkin"]),
        Rule("KFC", ["kfc"]),
        Rule("Jack in the Box", ["jackbox"], ["jack in the box"]),
        Rule("Greggs", ["greggsofficial"], ["greggs"]),
        Rule("Taco Bell", ["tacobellteam"], ["taco bell"]),
        Rule("Chipotle", ["chipotletweets"], ["chipotle"]),
        Rule("Arbys", ["arbyscares"], ["arbys"]),
        Rule("General Food", words=["lunch", "dinner", "breakfast", "meal", "snack"]),
        Rule("General Food", words=["chicken", "wings", "nuggets"]),
        Rule("General Food", words=["pizza", "pepperoni", "parmesan", "mozzarella"]),
        Rule(
            "General Food",
            words=["urger", "fries", "sandwich", "cheddar", "beef", "steak"],
        ),
        Rule("General Food", words=["coffee", "latte", "espresso", "tea", "drink"]),
    ],
    "Transportation": [
        Rule("American Air", ["americanair"], ["american airlines"]),
        Rule("British Airways", ["british_airways"], ["british airways", "ba"]),
        Rule("Southwest", ["southwestair"], ["southwest"]),
        Rule("Delta", ["delta"]),
        Rule("Alaska Air", ["alaskaair"], ["alaska airlines"]),
        Rule("Virgin Atlantic", ["virginatlantic"], ["virgin atlantic"]),
        Rule("AirAsia", ["airasia"]),
        Rule("JetBlue", ["jetblue"]),
        Rule("Virgin Trains", ["virgintrains"], ["virgin trains"]),
        Rule("GWR", ["gwrhelp"], ["great western railway"]),
        Rule("SW Railway", ["sw_help"], ["south western railway"]),
        Rule("National Rail", ["nationalrailenq"], ["national rail"]),
        Rule("London Midland", ["londonmidland"], ["london midland"]),
        Rule("Lyft", ["asklyft"], ["lyft"]),
    ],
    "Logistics & Shipping": [
        Rule("Uber", ["uber_support"], ["uber"]),
        Rule("UPS", ["upshelp"], ["ups"]),
        Rule("USPS", ["usps"], ["post office"]),
        Rule("FedEx", ["fedex"]),
        Rule("Postmates", ["postmates_help"], ["postmates"]),
        Rule("DoorDash", ["doordash"]),
    ],
    "Entertainment": [
        Rule("Sony", ["askplaystation"], ["playstation", "ps4", "ps5", "sony"]),
        Rule("Xbox", ["xboxsupport"], ["xbox"]),
        Rule("Activision", ["atviassist"], ["activision"]),
        Rule("Spotify", ["spotifycares"], ["spotify"]),
        Rule("Hulu", ["hulu_support"], ["hulu"]),
    ],
}

# General keywords by industry, tried in this order when no brand rule matches.
FALLBACK_RULES = {
    "Transportation": [
        Rule("General Transport", ["car", "vehicle", "driver"]),
        Rule("General Airline", ["airline", "boarded", "flight"]),
    ],
    "Telecom & Internet": [
        Rule("General ISP", ["lte", "residential", "wifi", "internet", "broadband"])
    ],
    "Logistics & Shipping": [
        Rule("General Courier", ["gps", "delivery", "package", "parcel"])
    ],
    "Technology": [Rule("General Tech", ["app", "login", "update"])],
}


def default_brand_rules(spark: SparkSession) -> DataFrame:
    """Return the catalogue as a rule table, with priorities starting at 1."""
    rules = [
        {
            **rule._asdict(),
            "category": category,
            "is_fallback": catalogue is FALLBACK_RULES,
        }
        for catalogue in (BRAND_RULES, FALLBACK_RULES)
        for category, category_rules in catalogue.items()
        for rule in category_rules
    ]
    return constant_table(
        spark,
        [{**rule, "priority": priority} for priority, rule in enumerate(rules, 1)],
        RULE_SCHEMA,
    )
