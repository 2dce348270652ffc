"""Compare the matching jobs with brute-force results. All names are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from claimpost.plans.matching.duplicates import find_duplicates
from claimpost.plans.matching.groups import linked_claim_groups
from claimpost.plans.matching.identity import (
    insured_identity_resolution,
    resolve_identities,
)
from claimpost.plans.matching.names import standard_insured_names
from claimpost.sources.tables import read_tables
from claimpost.statements import get_statement
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    as_multiset,
    edit_distance,
    make_df,
    least_connected,
    write_tables,
)


def key(text):
    return (text or "").rstrip(" ").upper()


@pytest.mark.parametrize(
    "limits",
    [(0, 3), (0, 0), (6, 1)],
    ids=["subsets", "pile-ups", "pairs, subsets and pile-ups"],
)
def test_duplicate_counts_are_exact_for_skewed_vins(spark, tmp_path, limits):
    rng = random.Random(11)
    ids = {
        rng.randrange(-(2**bits), 2**bits) for bits in (12, 30, 62) for _ in range(40)
    }
    vins = [f"{number:017d}" for number in [*range(30), *[0] * 20, *[1] * 10]]
    data_dir = write_tables(
        tmp_path,
        claims=[
            (n, "C", rng.choice("PPPQ"), date(1970, 1, rng.randint(1, 12))) for n in ids
        ],
        vehicles=[(n, vin) for n in ids for vin in rng.choices(vins, k=3)],
    )
    result_df = find_duplicates(
        *read_tables(spark, data_dir, "claims", "vehicles"), *limits
    )
    assert_matches_sql(result_df, data_dir, get_statement("duplicate_claims"))


def test_claims_are_grouped_transitively_by_policy_and_vin(spark, tmp_path):
    rng = random.Random(13)
    policies = {
        n: rng.choice([f"P{n % 40}", f"p{n % 40} ", " ", None]) for n in range(150)
    }
    vins = [*(f"v{number:016d}" for number in range(70)), *["UNKNOWN", None] * 10]
    vehicles = [(rng.choice([*range(170), None]), rng.choice(vins)) for _ in range(130)]
    link_keys = {n: {key(policy)} - {""} for n, policy in policies.items()}
    for claim_id, vin in vehicles:
        if claim_id in link_keys and len(key(vin)) == 17:
            link_keys[claim_id].add(vin)
    edges = [
        (a, b) for a, b in combinations(link_keys, 2) if link_keys[a] & link_keys[b]
    ]
    groups = least_connected(link_keys, edges)
    sizes = Counter(groups.values())

    claims = [(n, "C", policy) for n, policy in policies.items()]
    result_df = linked_claim_groups(
        spark, write_tables(tmp_path, claims=claims, vehicles=vehicles)
    )
    assert as_multiset(result_df) == as_multiset(
        (n, group, sizes[group]) for n, group in groups.items()
    )


def test_standard_name_is_most_frequent_spelling_in_group(spark, awkward_dir):
    names, policies, normalized = {}, {}, {}
    for claim_id, _, policy, _, name in sorted(generate_edge_case_tables()["claims"]):
        words = (name or "").upper().replace(",", " ").split(" ")
        if key(policy) and any(words):
            names[claim_id], policies[claim_id] = name, key(policy)
            normalized[claim_id] = " ".join(sorted(filter(None, words)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(names, 2)
        if policies[a] == policies[b]
        and edit_distance(normalized[a], normalized[b]) <= 2
    ]
    groups = least_connected(names, similar_pairs)
    spellings = defaultdict(Counter)
    for claim_id, name in names.items():
        spellings[groups[claim_id]][name] += 1
    assert as_multiset(standard_insured_names(spark, awkward_dir)) == as_multiset(
        (n, names[n], group, spellings[group].most_common(1)[0][0])
        for n, group in groups.items()
    )


def test_identity_resolution_merges_name_variants_but_not_distinct_insureds(
    spark, tmp_path
):
    rng = random.Random(17)

    def random_word():
        return "".join(rng.choices("bcdfghklmnprstvz", k=7))

    insureds = {
        "moved": [
            ("A1", "Zoë O'Vine-Hart"),
            ("a1\t", "OVINE HART, ZOE"),
            ("A2", "Zoe Ovina Hart"),
        ],
        "bought the car": [("B1", "Perrin Stoll"), ("B1", "Perrin Stoll Family Trust")],
        "firm": [("F1", "Xanthor Quibble"), ("F2", "Xanthor Quibble")],
        "first letter": [("T1", "Juva Ulfenorn"), ("T1", "alfenorn, Juva")],
        "short name": [("S1", "Al Ng"), ("S1", "Ali Ng")],
        "spouse": [("S1", "Jo Ng")],
        "namesake 1": [("N1", "Sam Common")],
        "namesake 2": [("N2", "Sam Common")],
        "no policy 1": [(None, "Sam Common")],
        "no policy 2": [(None, "Sam Common")],
    }
    for n in range(600):
        name = [
            f"Sam {random_word()}",
            f"{random_word()} Common",
            *[f"{random_word()} {random_word()}"] * 2,
        ][n % 4]
        insureds[f"other {n}"] = [
            (f"O{n}x{policy}", name) for policy in range(1 + n % 4 // 3)
        ]
    records = [
        (label, *record) for label, variants in insureds.items() for record in variants
    ]
    claims = [
        (n, f"C{n}", policy, None, name) for n, (_, policy, name) in enumerate(records)
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[*claims, (-1, "X", "A1", None, "unknown"), (-2, "Y", "A1", None, None)],
        vehicles=[(n, "Q" * 17) for n in (0, 2, 3)],
        claim_extracts=[(0, 1, "c0", "OUTSIDE-7", None, "Zoe O'Vine Harte")],
    )
    rows = insured_identity_resolution(spark, data_dir).collect()

    assert len(rows) == len(claims) + 3
    assert [row.insured_id for row in rows if row.record_id < 0] == [None, None]
    assignments = {
        (records[row.record_id][0], row.insured_id)
        for row in rows
        if row.record_id >= 0
    }
    assert (
        len(assignments)
        == len(insureds)
        == len({insured_id for _, insured_id in assignments})
    )
    assert {row.policy_count for row in rows if row.record_id == 0} == {3}


def test_identity_resolution_precision_and_recall_on_synthetic_pairs(
    spark, sample_data
):
    """Add new policies for existing VINs, held by the same owner, a relative or a buyer."""
    tables = read_tables(
        spark, str(sample_data / "sf0.01"), "claims", "vehicles", "claim_extracts"
    )
    claims_df, vehicles_df, extracts_df = tables
    eligible_df = claims_df.join(vehicles_df, "claim_id").where(
        "length(trim(vin)) = 17 AND insured_name RLIKE '^[A-Za-z]{4,} [A-Za-z]{4,}$'"
    )
    rng = random.Random(19)
    owners = rng.sample(
        sorted(eligible_df.select("claim_id", "insured_name", "vin").collect()), 300
    )

    def make_synthetic_name(index, name):
        first, last = name.split()
        typo_pos = rng.randrange(len(last))
        variants = [
            name,
            f"{last}, {first}".upper(),
            f"{first} {last[:typo_pos]}x{last[typo_pos + 1 :]}",
        ]
        return [*variants, f"Qwyx{index} {last}", f"Buyer{index} Stranger"][index % 5]

    owner_by_new_id = {-1 - n: (n, *owner) for n, owner in enumerate(owners)}
    new_claims = [
        (claim_id, f"NEW-{n}", f"NEW-{n}", None, make_synthetic_name(n, name))
        for claim_id, (n, _, name, _) in owner_by_new_id.items()
    ]
    new_vehicles = [
        (claim_id, owner[-1]) for claim_id, owner in owner_by_new_id.items()
    ]
    resolved_df = resolve_identities(
        claims_df.union(make_df(spark, new_claims, claims_df.schema)),
        vehicles_df.union(make_df(spark, new_vehicles, vehicles_df.schema)),
        extracts_df,
    )
    insured_ids = dict(
        resolved_df.where("source = 'claims'")
        .select("record_id", "insured_id")
        .collect()
    )
    predicted_matches = {
        n
        for new, (n, old, *_) in owner_by_new_id.items()
        if insured_ids[new] == insured_ids[old]
    }
    true_matches = {n for n in range(len(owners)) if n % 5 < 3}
    assert len(predicted_matches & true_matches) >= 0.98 * len(true_matches)
    assert len(predicted_matches & true_matches) >= 0.98 * len(predicted_matches)
