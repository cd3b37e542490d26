import random
from string import ascii_lowercase

import pytest

from erario.operators import similarity
from erario.operators.similarity import find_near_duplicates
from tests.support.brute_force import nearest_distances
from tests.support.tables import frame

ALPHABET = "abcdeñ😀 "


def add_typos(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[position + rng.randrange(2) :]
        )
    return text


def generate_names(rng):
    """Generate random names, many sharing long substrings, plus copies of some with up to three typos."""

    def random_word(length):
        return "".join(rng.choices(ALPHABET, k=length))

    names = [random_word(rng.randint(10, 30)) for _ in range(60)] + [
        random_word(rng.randint(0, 4)) for _ in range(6)
    ]
    names += [f"cooperativa agraria {random_word(7)}" for _ in range(80)] + [
        f"{random_word(6)} sociedad anónima" for _ in range(80)
    ]
    names += [f"{random_word(3)} hermanos {random_word(3)}" for _ in range(60)] + [
        random_word(1000)
    ]
    return names + [
        add_typos(name, rng.randint(0, 3), rng)
        for name in [*rng.sample(names, 150), names[-1]]
    ]


@pytest.mark.parametrize(
    "max_seekers", [1, 32], ids=["every bucket refined", "default"]
)
def test_near_duplicates_match_brute_force(spark, max_seekers):
    texts = dict(enumerate(generate_names(random.Random(max_seekers))))
    expected = nearest_distances(texts)
    matches = find_near_duplicates(
        frame(spark, "id long, text string", list(texts.items())), max_seekers
    ).collect()
    assert sorted(row.id for row in matches) == sorted(expected)
    assert all(expected[row.id][row.similar_id] == row.distance for row in matches)


def test_long_common_prefix_adds_at_most_one_bucketing_round(spark, monkeypatch):
    rng = random.Random(0)
    bucketed_dfs = []
    original_bucket_fn = similarity._file_in_buckets
    suffixes = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(1500)]
    monkeypatch.setattr(
        similarity,
        "_file_in_buckets",
        lambda *args: bucketed_dfs.append(original_bucket_fn(*args))
        or bucketed_dfs[-1],
    )
    rows_per_name = []
    for prefix in ("", "cooperativa de provision de obras y servicios publicos "):
        names = [prefix + suffix for suffix in [*suffixes, suffixes[0][1:]]]
        matches = find_near_duplicates(
            frame(spark, "id long, text string", list(enumerate(names)))
        )
        assert {0, 1500} <= {row.id for row in matches.collect()}
        rows_per_name.append(
            sum(bucketed_dfs.pop().count() for _ in list(bucketed_dfs)) / len(names)
        )
    assert rows_per_name[1] <= rows_per_name[0] + 8
