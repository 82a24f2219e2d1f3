"""Tests for parsing integer IDs written in decimal notation, such as 7.0."""

from pyspark.sql.functions import col

from shelfwise.functions.parsing import parse_whole_number
from shelfwise.sources.scratch import materialize
from tests.support import table


def test_id_is_parsed_with_single_cast(spark, capsys):
    expected = {"7": 7, "7.0": 7, " -7.00 ": -7, "7.": 7, f"{2**63 - 1}.0": 2**63 - 1}
    expected |= dict.fromkeys(["7.5", ".0", "7.0.0", "", f"{2**63}.0", None])
    input_df = materialize(table(spark, "text string", [(text,) for text in expected]))
    parsed_df = input_df.withColumn("id", parse_whole_number(col("text")))
    assert dict(parsed_df.collect()) == expected
    parsed_df.explain()
    assert "coalesce(try_cast" not in capsys.readouterr().out
