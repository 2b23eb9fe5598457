"""Compare the distributed algorithms with brute-force implementations on adversarial inputs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest

from runsheet.functions.records import fingerprint
from runsheet.operators import effects
from runsheet.operators.effects import ConvergenceError, fit_adjusted_means
from runsheet.operators.graphs import resolve_chains, connected_components
from runsheet.operators.ranks import with_lead
from runsheet.operators.spans import resolve_overlapping_spans
from runsheet.operators.spelling import BLOCK_LENGTH, fuzzy_join, find_one_edit_edges
from runsheet.plans.reports.jobs import (
    adjusted_county_response,
    symptom_spelling_groups,
)
from tests.brute_force import (
    find_connected_components,
    edit_distance,
    is_within_one_edit,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, connect_duckdb


def test_fingerprint_distinguishes_null_from_empty_and_preserves_column_boundaries(
    spark,
):
    rows = list(product([None, "", ":", "1", "1:", "-1", "0:"], repeat=3))
    fingerprints_df = make_df(spark, "a string, b string, c string", rows).select(
        fingerprint("abc")
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_resolve_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cyclic_edges = [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-4, -1),
        (-5, -4),
        (-6, -7),
        (-7, -6),
    ]
    expected = [(node, 300, 300 - node) for node, _ in chain]
    expected += [(node, None, None) for node, _ in cyclic_edges]
    assert_same_rows(
        resolve_chains(make_df(spark, "source int, target int", chain + cyclic_edges)),
        expected,
    )


def test_connected_components_on_paths_hubs_and_random_edges(spark):
    rng = Random(2)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(999, node) for node in range(400, 700)]
    edges += [tuple(rng.sample(range(700, 900), 2)) for _ in range(120)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    labels_df = connected_components(make_df(spark, "node bigint, other bigint", edges))
    assert_same_rows(
        labels_df, [(node, min(component)) for node, component in expected.items()]
    )


def test_with_lead_crosses_sort_key_boundaries(spark):
    rng = Random(3)
    rows = sorted(rng.sample(list(product(range(3), range(4), range(3), range(3))), 40))
    rows = [(*row, value) for value, row in enumerate(rows)]
    expected = [
        (*row, next_row[-1] if next_row and next_row[0] == row[0] else None)
        for row, next_row in pairwise([*rows, None])
    ]
    input_df = make_df(spark, "g int, a int, b int, c int, value int", rows)
    result_df = with_lead(input_df, ["g"], ["a", "b", "c"], "value", "next")
    assert_same_rows(result_df.select(*input_df.columns, "next"), expected)


def test_overlapping_spans_resolve_to_max_value(spark):
    rng = Random(4)
    starts = [(rng.randrange(6) ** 2 % 7, rng.randrange(150)) for _ in range(200)]
    spans = [
        (key, start, start + rng.choice([-1, 0, 1, 2, 5, 9, 70]), rng.randrange(999))
        for key, start in starts
    ]
    expected = {}
    for key, start, end, value in spans:
        for day in range(start, end):
            expected[key, day] = max(value, expected.get((key, day), value))
    result_df = resolve_overlapping_spans(
        make_df(spark, "key int, start int, end int, value int", spans), "key"
    )
    daily_values = [
        (key, day, value)
        for key, start, end, value in result_df.collect()
        for day in range(start, end)
    ]
    assert_same_rows(
        daily_values, [(*key_and_day, value) for key_and_day, value in expected.items()]
    )


def test_fuzzy_join_finds_all_pairs_within_max_distance(spark):
    rng = Random(5)
    texts, words = (
        {
            "".join(rng.choices("ab\N{GRINNING FACE}", k=rng.randrange(10)))
            for _ in range(250)
        }
        for _ in range(2)
    )
    pairs = (
        (text, word, edit_distance(text, word)) for text in texts for word in words
    )
    result_df = fuzzy_join(
        make_df(spark, "text string", list(zip(texts))),
        make_df(spark, "word string", list(zip(words))),
        max_distance=2,
    )
    assert_same_rows(result_df.distinct(), [pair for pair in pairs if pair[2] <= 2])


def test_one_edit_edges_match_brute_force_components_at_block_boundaries(spark):
    rng, texts = Random(6), {"", "a", "ab", "ba", "xy", "yx"}
    boundaries = [
        block * BLOCK_LENGTH + offset for block in (0, 1, 2) for offset in (-1, 0, 1)
    ][1:]
    for length, position in product([*boundaries, 3000], boundaries):
        for num_deleted, inserted in ((1, ""), (0, "z"), (1, "z"), (2, "zz")):
            text = "".join(rng.choices("cd\N{GRINNING FACE}", k=length))
            texts |= {text, text[:position] + inserted + text[position + num_deleted :]}
    texts = sorted(texts)
    nodes = range(len(texts))
    expected_edges = [
        (i, j)
        for i, j in combinations(nodes, 2)
        if is_within_one_edit(texts[i], texts[j])
    ]
    actual_edges = find_one_edit_edges(
        make_df(spark, "node int, text string", list(enumerate(texts)))
    ).collect()
    assert find_connected_components(nodes, actual_edges) == find_connected_components(
        nodes, expected_edges
    )


def test_symptom_spelling_groups(spark, tables_dir):
    symptoms = connect_duckdb(tables_dir).execute(
        "SELECT lower(primary_symptom) FROM incident_facts"
    )
    counts = Counter(text for (text,) in symptoms.fetchall() if text is not None)
    groups = find_connected_components(
        counts, (pair for pair in combinations(counts, 2) if is_within_one_edit(*pair))
    )
    expected = []
    for text, group in groups.items():
        canonical = min(group, key=lambda spelling: (-counts[spelling], spelling))
        expected.append(
            (text, counts[text], canonical, len(group), sum(map(counts.get, group)))
        )
    assert_same_rows(symptom_spelling_groups(spark, tables_dir), expected)


def solve_least_squares(cells):
    """Yield (group, weight, mean, adjusted mean) rows using a dense least-squares solver."""
    edges = [(("group", group), ("stratum", stratum)) for group, stratum, _, _ in cells]
    nodes = sorted({node for edge in edges for node in edge})
    design_matrix = np.array(
        [[node in edge for node in nodes] for edge in edges], dtype=float
    )
    weights, means = (np.array([cell[index] for cell in cells]) for index in (2, 3))
    sqrt_weights = np.sqrt(weights)
    coefficients = dict(
        zip(
            nodes,
            np.linalg.lstsq(
                design_matrix * sqrt_weights[:, None], means * sqrt_weights
            )[0],
        )
    )
    stratum_effects = np.array([coefficients[stratum] for _, stratum in edges])
    for node, component in find_connected_components(nodes, edges).items():
        if node[0] == "group":
            group_weights = weights * [group == node for group, _ in edges]
            component_weights = weights * [group in component for group, _ in edges]
            offset = np.average(stratum_effects, weights=component_weights)
            yield node[1], int(group_weights.sum()), np.average(
                means, weights=group_weights
            ), coefficients[node] + offset


def test_adjusted_county_response(spark, tables_dir):
    cells = connect_duckdb(tables_dir).execute("""
        SELECT incident_county AS county, chief_complaint_dispatch AS complaint, count(*),
            avg(provider_to_scene_mins)
        FROM incident_facts
        WHERE county NOTNULL AND complaint NOTNULL AND provider_to_scene_mins NOTNULL
        GROUP BY ALL
        """)
    assert_same_rows(
        adjusted_county_response(spark, tables_dir),
        solve_least_squares(cells.fetchall()),
    )


def test_adjusted_means_for_sparsely_connected_and_disconnected_groups(spark):
    rng = Random(7)
    edges = [(group, group + offset) for group in range(12) for offset in (0, 1)]
    edges += [(20, 20), (20, 21), (21, 21), (30, 30)]
    cells = [(*edge, rng.choice([1, 3, 5000]), rng.uniform(0, 60)) for edge in edges]
    input_df = make_df(
        spark, "group int, stratum int, weight bigint, mean double", cells
    )
    assert_same_rows(fit_adjusted_means(input_df), solve_least_squares(cells))


def test_fit_raises_convergence_error_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(effects, "STEPS_PER_GROUP", 0)
    monkeypatch.setattr(effects, "SPARE_STEPS", 2)
    cells = [
        (group, group + offset, 1, float(group * offset))
        for group in range(6)
        for offset in (0, 1)
    ]
    with pytest.raises(ConvergenceError):
        fit_adjusted_means(
            make_df(spark, "group int, stratum int, weight bigint, mean double", cells)
        )
