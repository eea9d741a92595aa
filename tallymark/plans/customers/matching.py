"""Fuzzy matching to find customers with multiple ids, despite misspelt names and changed emails.

Two records match if their names differ by at most one typo and they share a supporting attribute
(``clue``): email, city or signup date. There are no pairwise comparisons. Records are blocked on
each combination of name key and attribute, then linked to the smallest id in their block.

In a large table, different people can share a name and a city. A block is therefore accepted only
if one of its names is unlikely to occur with the attribute by chance, based on the frequencies of
the name's tokens and the attribute. Misspelt tokens are rare, which distinguishes "Mraia Rossi"
from both Maria and Mario Rossi.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    nullif,
    nvl,
    product,
    sequence,
    sort_array,
    split,
    substring_index,
    trim,
    try_divide,
    upper,
    when,
)

from tallymark.functions.names import (
    plain_name,
    normalize_text,
    blocking_key_count,
    blocking_key,
)
from tallymark.functions.parsing import PLACEHOLDERS
from tallymark.operators.components import connected_components
from tallymark.operators.duplicates import count_by_key
from tallymark.operators.reports import union_with_label
from tallymark.operators.skew import skew_join
from tallymark.plans.customers.identity import ATTRIBUTE_COLUMNS, mailbox
from tallymark.sources.scratch import materialize

# Accept a match if at most this many people are expected to share the name and attribute by chance.
MAX_CHANCE_MATCHES = 2e-4

# Tokens are modelled as random letters from an alphabet of this size to floor their probability.
_ALPHABET_SIZE = 26

_BLOCKING_KEY = ["spelling", "clue"]
_ID_NAME_COLUMNS = ["customer_id", "plain_name"]


def find_fuzzy_duplicates(
    sources: Mapping[str, DataFrame], max_coincidence: float = MAX_CHANCE_MATCHES
) -> DataFrame:
    """Return the cleaned customer records from any source that match a record with another id.

    ``person_id`` is the smallest id in the matched cluster, ``person_ids`` is the number of ids in
    it, and ``matched_on`` lists the attribute types that supported the name match.
    """
    records = _prepare_for_matching(union_with_label("source", sources))
    record_attributes = records.select(
        "customer_id", "plain_name", explode("clues").alias("clue")
    )
    candidates = _find_match_candidates(record_attributes, _build_name_keys(records))
    accepted_blocks = _estimate_chance_matches(candidates, records).filter(
        col("chance") <= max_coincidence
    )
    matches = materialize(
        skew_join(candidates, accepted_blocks, _BLOCKING_KEY, "left_semi")
    )

    clusters = connected_components(
        matches.select("first_id", "customer_id").toDF("a", "b")
    )
    attribute_types = sort_array(collect_set(substring_index("clue", ":", 1)))
    match_reasons = matches.groupBy(*_ID_NAME_COLUMNS).agg(
        array_join(attribute_types, ",").alias("matched_on")
    )
    clusters = clusters.toDF("customer_id", "person_id", "person_ids")
    matched_names = skew_join(match_reasons, clusters, "customer_id", probe=matches)
    return skew_join(records, matched_names, _ID_NAME_COLUMNS).select(
        "person_id",
        "person_ids",
        "source",
        "customer_id",
        *ATTRIBUTE_COLUMNS,
        "matched_on",
    )


def _prepare_for_matching(records: DataFrame) -> DataFrame:
    """Return the distinct records with an id and a name, adding ``plain_name`` and ``clues``."""
    match_attributes = {
        "email": mailbox(),
        "city": nullif(normalize_text(_nullify_placeholder("city")), lit("")),
        "signup_date": col("signup_date").cast("string"),
    }
    prefixed_values = (
        nvl(concat(lit(f"{field}:"), value), lit(""))
        for field, value in match_attributes.items()
    )
    records_with_id = records.select(
        "source", "customer_id", *ATTRIBUTE_COLUMNS
    ).dropna(subset="customer_id")
    prepared = records_with_id.distinct().withColumns(
        {
            "plain_name": plain_name(_nullify_placeholder("name")),
            "clues": array_remove(array(*prefixed_values), ""),
        }
    )
    return materialize(prepared).filter(col("plain_name") != "")


def _nullify_placeholder(column_name: str) -> Column:
    """Replace placeholder values with null, ignoring case and surrounding spaces."""
    return when(~upper(trim(column_name)).isin(*PLACEHOLDERS), col(column_name))


def _build_name_keys(records: DataFrame) -> DataFrame:
    """Return each name's own blocking key and any keys it shares with another name.

    Other keys cannot produce a match. The window runs over distinct names, so each window
    partition contains only the spelling variants of one name.
    """
    key_index = col("index")
    key_window = Window.partitionBy("spelling")
    return (
        records.select("plain_name")
        .distinct()
        .withColumn(
            "index", explode(sequence(lit(0), blocking_key_count("plain_name") - 1))
        )
        .withColumn("spelling", blocking_key("plain_name", key_index))
        .withColumn("sharers", count("*").over(key_window))
        .filter((key_index == 0) | (col("sharers") > 1))
        .select("plain_name", "spelling")
        .distinct()
    )


def _find_match_candidates(
    record_attributes: DataFrame, name_keys: DataFrame
) -> DataFrame:
    """Return the rows in blocks with multiple ids, adding the block's lowest id as ``first_id``."""
    keyed_records = materialize(skew_join(record_attributes, name_keys, "plain_name"))
    multi_id_blocks = (
        keyed_records.groupBy(*_BLOCKING_KEY)
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter(col("first_id") != col("last_id"))
        .drop("last_id")
    )
    return materialize(skew_join(keyed_records, multi_id_blocks, _BLOCKING_KEY))


def _estimate_chance_matches(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate how many other people would share each block's rarest name and attribute by chance.

    Tokens and attributes are assumed independent. They are counted over distinct names outside the
    block, so one person's spelling variants or duplicate ids don't inflate them at any table size.
    """
    name_tokens = split("plain_name", " ")
    features = records.select(
        "plain_name", explode(concat(name_tokens, "clues")).alias("trait")
    )
    feature_counts = count_by_key(features.distinct(), "trait")
    total_names = records.agg(count_distinct("plain_name")).first()[0]

    block_names = candidates.select(*_BLOCKING_KEY, "plain_name").distinct()
    block_features = block_names.withColumn(
        "trait", explode(array_union(name_tokens, array("clue")))
    )
    count_outside_block = col("row_count") - count("*").over(
        Window.partitionBy(*_BLOCKING_KEY, "trait")
    )
    probability_floor = when(
        col("trait") != col("clue"), F.pow(_ALPHABET_SIZE, -length("trait"))
    )
    return (
        skew_join(block_features, feature_counts, "trait")
        .repartition(*_BLOCKING_KEY)
        .withColumn(
            "share",
            greatest(
                try_divide(count_outside_block, lit(total_names)), probability_floor
            ),
        )
        .groupBy(*_BLOCKING_KEY, "plain_name")
        .agg((total_names * product("share")).alias("chance"))
        .groupBy(*_BLOCKING_KEY)
        .agg(F.min("chance").alias("chance"))
    )
