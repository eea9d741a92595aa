"""Tests for customer entity resolution. All people and emails are synthetic."""

import math
import random
from datetime import date
from itertools import combinations

from tallymark.functions.names import plain_name
from tallymark.plans.customers.matching import find_fuzzy_duplicates
from tests.support import assert_rows, create_dataframe, merged_sets, collect_rows

SCHEMA = "customer_id bigint, name string, email string, signup_date date, city string"


def resolve_person_ids(spark, records, **options):
    matches_df = find_fuzzy_duplicates(
        {"crm": create_dataframe(spark, records, SCHEMA)}, **options
    )
    return {row.customer_id: row.person_id for row in matches_df.collect()}


def test_name_variants_normalize_to_same_value(spark):
    variants = [
        " Zoë  D'Arcy ",
        "ZOË DARCY",
        "D’Arcy, Zoe",
        'Zoe "Zo" Darcy',
        "Zoe Darcy\nc/o the front desk, north",
    ]
    names_df = create_dataframe(
        spark, [(variant,) for variant in variants], "name string"
    )
    assert set(collect_rows(names_df.select(plain_name("name")))) == {("zoe darcy",)}


def test_match_requires_similar_name_and_shared_attribute(spark, no_broadcast):
    placeholder_names = ["unknown", "UNKNOWN", None, "", "?"]
    crm_rows = [
        (1, "Marla Vossberg", "marla@example.com", None, "Elm Ford"),
        (1, "Marla Vossberg", "marla@example.com", None, "Elm Ford"),
        (2, "Mrala Vossberg", "new@example.com", None, "ELM  FORD"),
        (4, "Marla Vossberg", None, None, "Far Bay"),
        (5, "Odo Quillfeather", "marla@example.com", date(2020, 1, 1), "Elm Ford"),
        (None, "Marla Vossberg", "marla@example.com", None, "Elm Ford"),
        *(
            (customer_id, name, None, None, "Elm Ford")
            for customer_id, name in enumerate(placeholder_names, 6)
        ),
        *(
            (customer_id, "Ilse Tarnwick", None, None, " n/a")
            for customer_id in (11, 12)
        ),
    ]
    billing_rows = [
        (3, "Vossberg, Marla", " NEW@example.com", None, None),
        (13, "Quillfeather Odo", None, date(2020, 1, 1), None),
        (4, "Marla Vosberg", None, None, "Far Bay"),
    ]
    matches_df = find_fuzzy_duplicates(
        {
            "crm": create_dataframe(spark, crm_rows, SCHEMA),
            "billing": create_dataframe(spark, billing_rows, SCHEMA),
        }
    )
    assert_rows(
        matches_df.select(
            "person_id", "person_ids", "source", "customer_id", "matched_on"
        ),
        [
            (1, 3, "crm", 1, "city"),
            (1, 3, "crm", 2, "city,email"),
            (1, 3, "billing", 3, "email"),
            (5, 2, "crm", 5, "signup_date"),
            (5, 2, "billing", 13, "signup_date"),
        ],
    )


def test_short_names_match_only_with_sufficient_evidence(spark):
    records = [
        (1, "Ana Diaz", "ana@example.com", date(2020, 1, 1), "Elm"),
        (2, "Ana Daiz", "ana@example.com", date(2020, 1, 1), "Elm"),
        (3, "Li", "li@example.com", None, "Elm"),
        (4, "Lu", "lu@example.com", None, "Elm"),
    ]
    assert resolve_person_ids(spark, records) == {1: 1, 2: 1}


def test_long_names_are_compared_without_truncation(spark):
    prefix = "Anna " + "lo" * 700
    records = [
        (n, prefix + suffix, None, None, "Elm")
        for n, suffix in enumerate(["berg", "breg", "wick"])
    ]
    assert resolve_person_ids(spark, records) == {0: 0, 1: 0}


def test_blocking_keys_find_same_matches_as_pairwise_comparison(spark):
    rng = random.Random(2)
    records = [
        (
            customer_id,
            "".join(rng.choices("abc", k=rng.randint(7, 9))),
            None,
            None,
            rng.choice("xy"),
        )
        for customer_id in range(250)
    ]

    def get_deletion_variants(name):
        return {name} | {name[:i] + name[i + 1 :] for i in range(len(name))}

    pairs = [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if a[4] == b[4] and get_deletion_variants(a[1]) & get_deletion_variants(b[1])
    ]
    expected = {
        customer_id: min(component)
        for component in merged_sets(pairs)
        for customer_id in component
    }
    assert 50 < len(expected) < 250
    assert resolve_person_ids(spark, records, max_coincidence=math.inf) == expected


def test_finds_injected_duplicates_with_high_precision_and_recall(spark):
    rng = random.Random(4)

    def generate_words(count):
        syllables = [c + v for c in "bdfgklmnprstv" for v in "aeiou"]
        return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]

    def add_typo(name):
        pos = rng.randrange(len(name) - 1)
        typos = [
            name[pos + 1] + name[pos],
            name[pos],
            name[pos] + "x",
            name[pos : pos + 2] + "y",
        ]
        return name[:pos] + rng.choice(typos) + name[pos + 2 :]

    first_names = generate_words(60)
    last_names = generate_words(300)
    cities = generate_words(40)
    names = [
        f"{rng.choice(first_names)} {rng.choice(last_names)}" for _ in range(20_000)
    ]
    people = [
        (customer_id, name, f"{customer_id}@example.com", None, rng.choice(cities))
        for customer_id, name in enumerate(names)
    ]
    name_city_collisions = len(people) - len(
        {(person[1], person[4]) for person in people}
    )
    assert name_city_collisions > 200

    originals = {100_000 + person[0]: person for person in rng.sample(people, 300)}
    duplicates = [
        (n, add_typo(p[1]), f"{n}@example.com", None, p[4])
        for n, p in originals.items()
    ]
    person_ids = resolve_person_ids(spark, people + duplicates)
    true_positives = sum(
        n in person_ids and person_ids[n] == person_ids.get(person[0])
        for n, person in originals.items()
    )
    merge_count = sum(
        customer_id != person_id for customer_id, person_id in person_ids.items()
    )
    assert true_positives / len(originals) > 0.9
    assert true_positives / merge_count > 0.9


def test_handles_skew_when_one_person_has_a_third_of_all_ids(spark, no_broadcast):
    records = [(n, "Marla Vossberg", "m@example.com", None, None) for n in range(1000)]
    other_ids = range(1000, 3000)
    records += [
        (n, f"Someone {n * 7919}", f"{n}@example.com", None, None) for n in other_ids
    ]
    assert resolve_person_ids(spark, records) == dict.fromkeys(range(1000), 0)
