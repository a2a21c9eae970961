"""Compute totals from JSON objects that map order ids to amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, regexp_replace

_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_sentinel(json_text: Column) -> Column:
    """Parse JSON text into an array containing the object followed by a sentinel.

    Spark parses the number 12 and the string "12" identically, so every string is prefixed with a letter.
    It also ignores trailing content after an object, so a sentinel is appended that only parses after valid input.
    """
    prefixed = regexp_replace(json_text, _JSON_STRING, '"s$1"')
    wrapped = concat(lit("["), prefixed, lit(',{"end":""}]'))
    return from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)


def compute_order_totals(events: DataFrame) -> DataFrame:
    """Count and sum the numeric values in `props`; both are null if it is not a valid JSON object.

    For duplicate keys, only the last value is used.
    """
    entries_expr = """if(size(parsed) = 2 AND map_contains_key(get(parsed, 1), 'end'),
        sort_array(transform(map_entries(get(parsed, 0)), (m, place) -> struct(m.key, place, m.value))),
        NULL) AS members"""
    amounts_expr = """filter(members, (m, place) ->
        NOT m.key <=> get(members, place + 1).key AND m.value RLIKE '^-?[0-9]') AS amounts"""
    return (
        events.select("event_id", _parse_with_sentinel(col("props")).alias("parsed"))
        .selectExpr("event_id", entries_expr)
        .selectExpr("event_id", amounts_expr)
        .selectExpr(
            "event_id",
            "bigint(array_size(amounts)) AS nb_orders",
            "aggregate(amounts, 0D, (total, m) -> total + double(m.value)) AS total_order_value",
        )
    )
