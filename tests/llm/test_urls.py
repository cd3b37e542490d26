import random
import re
from itertools import combinations

from erario.llm.queries import URL_RULES, url_verdicts
from erario.llm.sql import LISTED_URL_VERDICTS_SQL
from erario.llm.urls import ALLOW, BLOCK, ListRule, filter_urls, mine_url_rules
from tests.llm.corpus import generate_text, run_sql
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.plans import physical_plan
from tests.support.tables import frame

# All URLs are synthetic. A URL is blocked only if it has both "free" in its host and "spins" in its path.
SITE_NAMES = generate_text(30, "sites").split()
LABELLED_URLS = [
    (
        f"http://{host}-{name}.test/{path}/{index}",
        BLOCK if (host, path) == ("free", "spins") else ALLOW,
    )
    for index, name in enumerate(SITE_NAMES)
    for host in ("free", "town")
    for path in ("spins", "books")
]
RULE_COLUMNS = ("tokens", "verdict", "confidence", "support")


def pages(spark, urls):
    return frame(
        spark,
        "page_id long, url string, host int, verdict int",
        [(*row, 0, 0) for row in urls],
    )


def mine_rules(spark, labelled_urls, **options):
    return mine_url_rules(
        frame(spark, "url string, verdict string", labelled_urls), **options
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (
            "HTTP://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, ALLOW),
        ("http://Ü.net:80/es/\n", "Ü.net:80", "/es/\n", None, ALLOW),
        ("://net/fr/" + "x" * 100_000, "net", "/fr/" + "x" * 100_000, "net/fr/", BLOCK),
    ]
    urls = [
        (None, None),
        (0, None),
        *((page_id, case[0]) for page_id, case in enumerate(cases)),
    ]
    expected = [
        (None, *cases[0][1:]),
        (0, *cases[0][1:]),
        *((page_id, *case[1:]) for page_id, case in enumerate(cases)),
    ]
    assert (
        collect_sorted(
            filter_urls(pages(spark, urls), URL_RULES),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_mines_only_minimal_rules_meeting_support_and_confidence(spark):
    noise = [
        (None, BLOCK),
        ("http://odd.test/", None),
        *[("http://rare.test/once", BLOCK)] * 50,
    ]
    assert collect_sorted(mine_rules(spark, LABELLED_URLS + noise), *RULE_COLUMNS) == [
        (["host:free", "path:spins"], BLOCK, 1.0, 30 / 121),
        (["host:town"], ALLOW, 1.0, 60 / 121),
        (["path:books"], ALLOW, 1.0, 60 / 121),
    ]


def test_mined_rule_requires_all_tokens_and_list_rules_take_precedence(spark):
    urls = [
        "http://FREE9.example/a/spins",
        "http://free.example/a",
        "http://spins.example/free",
        "http://free.ok/spins",
    ]
    verdicts_df = filter_urls(
        pages(spark, enumerate(urls)),
        [ListRule(ALLOW, "ok")],
        mine_rules(spark, LABELLED_URLS),
    )
    assert collect_sorted(verdicts_df, "page_id", "verdict", "mined_rule") == [
        (0, BLOCK, "host:free & path:spins"),
        *((page_id, ALLOW, None) for page_id in (1, 2, 3)),
    ]


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = generate_text(60, "template").replace(" ", "/")
    rules = mine_rules(
        spark,
        LABELLED_URLS
        + [(f"http://farm.test/{path}/{index}", BLOCK) for index in range(60)],
    )
    assert 1 < rules.where("verdict = 'block'").count() < 20


def test_cooccurring_tokens_match_individually(spark):
    unlisted = [
        "http://new.example/poker",
        "http://lucky.example/",
        "http://lucky.example/poker",
        "http://a.example/",
    ]
    listed = [
        f"http://{site}/{index}"
        for site in ("lucky.test/poker", "town.test/books")
        for index in range(6)
    ]
    rules = [ListRule(BLOCK, "lucky.test"), ListRule(ALLOW, "town.test")]
    verdicts_df = filter_urls(pages(spark, enumerate(unlisted + listed)), rules).where(
        "rule IS NULL"
    )
    assert collect_sorted(verdicts_df, "page_id", "verdict", "mined_rule") == [
        (0, BLOCK, "path:poker"),
        (1, BLOCK, "host:lucky"),
        (2, BLOCK, "path:poker"),
        (3, ALLOW, None),
    ]


def test_supplied_rules_match_aliases_when_present(spark):
    mined_rules = mine_rules(
        spark,
        [
            (url.replace("/spins/", "/spins/wheel/"), verdict)
            for url, verdict in LABELLED_URLS
        ],
    )
    pages_df = pages(
        spark,
        enumerate(["http://free.example/wheel", "http://new.example/spins/wheel"]),
    )
    for rules, expected in (
        (mined_rules, "host:free & path:wheel"),
        (mined_rules.select(*RULE_COLUMNS), None),
    ):
        assert collect_sorted(
            filter_urls(pages_df, [], rules), "page_id", "mined_rule"
        ) == [(0, expected), (1, None)]


def brute_force_rules(examples, needed, min_confidence):
    """Mine all minimal association rules of any length from (token set, verdict) pairs."""
    vocabulary = sorted(set().union(*(tokens for tokens, _ in examples)))
    rules = {}
    candidates = [(token,) for token in vocabulary]
    while candidates:
        itemset = candidates.pop()
        verdicts = [
            verdict for tokens, verdict in examples if tokens.issuperset(itemset)
        ]
        if len(verdicts) >= needed:
            candidates += [
                (*itemset, token) for token in vocabulary if token > itemset[-1]
            ]
        for verdict in (ALLOW, BLOCK):
            if (
                support_count := verdicts.count(verdict)
            ) >= needed and support_count / len(verdicts) >= min_confidence:
                rules[itemset, verdict] = (
                    support_count / len(verdicts),
                    support_count / len(examples),
                )
    return sorted(
        (list(itemset), verdict, confidence, support)
        for (itemset, verdict), (confidence, support) in rules.items()
        if not any(
            rules.get((subset, verdict), [0])[0] >= confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    )


def test_rules_mined_from_long_urls_match_brute_force(spark):
    rng = random.Random(1)
    words = sorted(generate_text(22, "segments").split())
    paths = sorted(
        {tuple(word for word in words if rng.random() < 0.6) for _ in range(300)}
    )
    # Block paths that contain both or neither of two words, so neither word is predictive on its own.
    verdicts = [
        BLOCK if (words[3] in path) == (words[17] in path) else ALLOW for path in paths
    ]
    urls = [f"http:///{'/'.join(path)}" for path in paths]
    tokens = [{f"path:{word}" for word in path} for path in paths]
    expected = brute_force_rules(
        list(zip(tokens, verdicts)), needed=35, min_confidence=0.6
    )
    assert [f"path:{words[3]}", f"path:{words[17]}"] in [rule[0] for rule in expected]
    assert {2, 3, 4} <= {len(rule[0]) for rule in expected}
    assert (
        sorted(
            collect_sorted(
                mine_rules(
                    spark, list(zip(urls, verdicts)), min_urls=35, min_confidence=0.6
                ),
                *RULE_COLUMNS,
            )
        )
        == expected
    )


def test_mines_rule_requiring_five_tokens(spark):
    paths = [
        "/".join(words) for size in (5, 4) for words in combinations("abcde", size)
    ]
    labelled_urls = [
        (f"http:///{path}/{page}", BLOCK if path == paths[0] else ALLOW)
        for path in paths
        for page in range(5)
    ]
    unlisted_df = pages(
        spark, enumerate(f"http://new.example/{path}" for path in paths)
    )
    verdicts_df = filter_urls(unlisted_df, [], mine_rules(spark, labelled_urls))
    assert collect_sorted(verdicts_df, "page_id", "verdict", "mined_rule") == [
        (0, BLOCK, "path:a & path:b & path:c & path:d & path:e"),
        *((page_id, ALLOW, None) for page_id in range(1, 6)),
    ]


def test_mines_no_rules_without_frequent_tokens(spark):
    assert (
        mine_rules(spark, [(f"http://{name}/", BLOCK) for name in SITE_NAMES]).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []


def test_sample_report_applies_list_rules_without_python_udfs(
    spark, sample_dir, written_plans
):
    verdicts_df = url_verdicts(spark, sample_dir)
    list_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        list_verdicts_df.collect(), run_sql(LISTED_URL_VERDICTS_SQL, sample_dir)
    )
    assert collect_sorted(
        verdicts_df.where("rule IS NULL").select("verdict").distinct()
    ) == [(ALLOW,), (BLOCK,)]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*written_plans, physical_plan(verdicts_df)]),
    )
