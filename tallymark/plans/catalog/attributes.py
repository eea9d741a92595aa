"""Flatten the JSON columns of product listings into one row per attribute and value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    flatten,
    from_json,
    get,
    inline_outer,
    lit,
    map_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from tallymark.functions.columns import explode_records
from tallymark.sources.lake import Lake

ATTRIBUTES_TABLE = "catalog/attributes"

# Columns containing a JSON object in which each field is an attribute.
_JSON_OBJECT_COLUMNS = ("product_details", "amount_of_stars")

# Columns containing a JSON array of objects, mapped to their (name field, value field).
# If there is no name field, the name of the value field is used as the attribute name.
_JSON_ARRAY_FIELDS = {
    "product_specifications": ("specification_name", "specification_value"),
    "more_offers": ("offer_name", "offer_value"),
    "sizes": (None, "size"),
}

_JSON_OBJECT_SCHEMA = "map<string, string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def explode_attributes(listings: DataFrame) -> DataFrame:
    """Return the distinct, unnormalized attributes per product id and ``source_column``.

    Malformed JSON or a schema mismatch produces one row with the raw value in ``unreadable_text``.
    """
    unpivoted_cols = explode_records(
        {"source_column": name, "text": col(name), "entries": _parse_entries(name)}
        for name in (*_JSON_OBJECT_COLUMNS, *_JSON_ARRAY_FIELDS)
    )
    malformed_text = when(col("entries").isNull(), col("text")).alias("unreadable_text")
    return (
        listings.dropna(subset="product_id")
        .select("product_id", unpivoted_cols)
        .filter((col("text") != "") & ~array_size("entries").eqNullSafe(0))
        .select("product_id", "source_column", inline_outer("entries"), malformed_text)
        .withColumnRenamed("key", "attribute")
        .distinct()
    )


def write_attributes(lake: Lake, listings: DataFrame) -> DataFrame:
    """Overwrite the attribute and malformed-record tables, and return the attributes."""
    is_valid = col("unreadable_text").isNull()
    table_names = ("attributes", "unreadable")
    attributes, _ = lake.replace_pair(
        ATTRIBUTES_TABLE, explode_attributes(listings), is_valid, table_names
    )
    return attributes.drop("unreadable_text")


def _parse_entries(column_name: str) -> Column:
    """Parse a JSON column into an array of ``key``/``value`` structs, or null if malformed."""
    if column_name in _JSON_OBJECT_COLUMNS:
        return map_entries(_parse_json_strict(column_name, _JSON_OBJECT_SCHEMA))
    name_field, value_field = _JSON_ARRAY_FIELDS[column_name]

    def extract_entry(element: Column) -> Column:
        key = (
            try_element_at(element, lit(name_field)) if name_field else lit(value_field)
        )
        value = try_element_at(element, lit(value_field))
        entry = struct(key.alias("key"), value.alias("value"))
        return when(element.isNotNull(), array(entry))

    # A non-object element maps to null, which makes flatten return null for the whole array.
    return flatten(
        transform(
            _parse_json_strict(column_name, f"array<{_JSON_OBJECT_SCHEMA}>"),
            extract_entry,
        )
    )


def _parse_json_strict(column_name: str, schema: str) -> Column:
    """Parse a column as exactly one JSON value matching ``schema``, or return null.

    Spark ignores trailing content and coerces a single object to a one-element array. It does
    neither inside an array, so the text is wrapped as the first element of a two-element array.
    """
    wrapped = from_json(
        concat(lit("["), column_name, lit(",null]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return get(
        get(F.filter(array(wrapped), lambda parsed: array_size(parsed) == 2), 0), 0
    )
