import re
from collections import Counter

import pytest

from erario.plans.taxpayers.duplicates import similar_taxpayer_names
from erario.plans.withholdings.reports import withholding_network_rank
from tests.support import brute_force
from tests.support.compare import collect_sorted
from tests.support.tables import read_rows


def test_edit_distance_ignores_case_and_extra_spaces_but_not_accents(spark, extract):
    # The names are synthetic test data.
    names = [
        ("ÑANDÚ  del Sur", None),
        (" ñandú del", "sur"),
        ("Molinos Río", "SA"),
        ("Molino Rio", "SA"),
    ]
    names += [("Corto", "SA"), ("Corto", "SA"), (None, None), ("Nada Parecido", "SRL")]
    persons = [
        {"sujeto_id": n, "razon_social": last, "nombre": first}
        for n, (last, first) in enumerate(names)
    ]
    matches_df = similar_taxpayer_names(spark, extract(persons=persons))
    assert collect_sorted(matches_df) == [(0, 1, 0), (1, 0, 0), (2, 3, 2), (3, 2, 2)]


def test_similar_names_match_brute_force(spark, sample_dir):
    names = {
        person["sujeto_id"]: re.sub(
            " +", " ", f"{person['razon_social'] or ''} {person['nombre'] or ''}"
        ).strip(" ")
        for person in read_rows(sample_dir, "persons")
    }
    expected = brute_force.nearest_distances(
        {key: name.lower() for key, name in names.items() if len(name) >= 10}
    )
    actual = collect_sorted(similar_taxpayer_names(spark, sample_dir))
    assert [person_id for person_id, _, _ in actual] == sorted(expected)
    assert all(
        expected[person_id][match_id] == distance
        for person_id, match_id, distance in actual
    )


def test_network_rank_matches_reference_page_rank(spark, awkward_dir):
    weights = Counter()
    for taxpayer, agent, _, amount in {
        tuple(row.values()) for row in read_rows(awkward_dir, "withholdings")
    }:
        if None not in (taxpayer, agent, amount) and taxpayer != agent and amount > 0:
            weights[agent, taxpayer] += float(amount)
    scores = dict(withholding_network_rank(spark, awkward_dir).collect())
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-9)
    assert sum(scores.values()) == pytest.approx(1)
