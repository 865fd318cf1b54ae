"""Name lookup table built from the optional `gender-guesser` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillecho.folders import materialize


def gender_guesser_names(spark: SparkSession) -> DataFrame:
    """Return every name in the package with its country-independent gender class.

    Joining this table gives the same labels as calling the package per row, and the executors don't
    need it installed. The dictionary has a fixed size of tens of thousands of names.
    """
    from gender_guesser.detector import Detector

    detector = Detector()
    entries = [(name, detector.get_gender(name)) for name in detector.names]
    return materialize(
        spark.createDataFrame(entries, "first_name string, name_class string")
    )
