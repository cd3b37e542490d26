"""URL filtering with an allow/block list, extended by association rules that FP-growth mines from labelled URLs.

Uses only DataFrame functions and MLlib. URLs are deduplicated, so each is tokenised, counted and matched once.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.documents import broadcast_if_small
from erario.llm.runtime import store, stores_only_result
from erario.operators.joins import join_on

ALLOW, BLOCK = "allow", "block"

# FP-growth mines itemsets of up to this many tokens. Longer itemsets are built by extending these seeds.
_SEED_ITEMSET_SIZE = 3
_TOKENS_PER_CHUNK = 3
_ALIASES_SCHEMA = "array<struct<token: string, representative: string>>"


class ListRule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_url_host(url: Column) -> Column:
    """Extract the host: from the first `://` to `/`, `?` or `#`, with A-Z lowercased. Empty if null or no `://`."""
    return F.translate(
        _extract_url_part(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_url_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def extract_url_tokens(url: Column) -> Column:
    """Split the host, path and query into distinct lowercase alphabetic tokens, prefixed as in `host:casino`."""
    parts = {
        "host": extract_url_host(url),
        "path": extract_url_path(url),
        "query": _extract_url_part(url, r"://[^?#]*([^#]*)"),
    }
    return F.array_distinct(
        F.concat(*(_prefixed_tokens(part, prefix) for prefix, part in parts.items()))
    )


def apply_list_rules(pages: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` with its `verdict`.

    Both are null if no rule matches. Ties are broken by the longer host, then by list order.
    """
    host, path = F.col("host"), F.col("path")
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    best_match = F.coalesce(
        *cases, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    url = F.col("url").cast("string")
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        extract_url_host(url).alias("host"),
        extract_url_path(url).alias("path"),
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


@stores_only_result
def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 5,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine association rules (`tokens`, `verdict`, `confidence`, `support`, `aliases`) from `url` and `verdict`.

    A rule must hold for at least `min_support` of the distinct labelled URLs and at least `min_urls` of them, reach
    `min_confidence`, and have higher confidence than every rule on a proper subset of its tokens. Nulls are ignored.

    The search is exhaustive, regardless of rule length or tokens per URL. Tokens that occur in exactly the same URLs
    yield equivalent rules, so `tokens` contains only the first by code point. `aliases` maps each other `token` to
    that `representative`, and the rule holds with any of them substituted.
    """
    valid_labels = labelled.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    ).select("url", "verdict")
    urls = store(
        valid_labels.distinct().withColumn("tokens", extract_url_tokens(F.col("url")))
    )
    url_count = urls.count()
    min_count = max(min_support * url_count, min_urls, 1)
    if url_count < min_count:
        placeholder_columns = {
            "confidence": F.lit(0.0),
            "support": F.lit(0.0),
            "aliases": F.lit(None).cast(_ALIASES_SCHEMA),
        }
        return (
            urls.select("tokens", "verdict").withColumns(placeholder_columns).limit(0)
        )

    frequent_tokens = store(_find_frequent_tokens(urls, min_count))
    urls = store(_keep_representative_tokens(urls, frequent_tokens))
    seed_itemsets = store(_find_frequent_itemsets(urls, min_count, _SEED_ITEMSET_SIZE))
    # Pre-aggregate by token set: a site's URLs mostly differ only in digits, so there are far fewer sets than URLs.
    is_blocked = F.col("verdict") == BLOCK
    token_sets = urls.groupBy("tokens").agg(
        F.count("*").alias("urls"), F.count_if(is_blocked).alias("blocked")
    )
    itemset_counts = store(
        _count_itemset_verdicts(
            _match_rules(token_sets, seed_itemsets), F.col("matched.tokens"), min_count
        )
    )
    correct = F.col("right")
    incorrect = F.col("wrong")
    majority_verdicts = _extend_itemsets(itemset_counts, token_sets, min_count).filter(
        (correct > incorrect) | ((correct == incorrect) & is_blocked)
    )
    rules = majority_verdicts.select(
        "tokens",
        "verdict",
        (correct / (correct + incorrect)).alias("confidence"),
        (correct / url_count).alias("support"),
    )
    return _add_token_aliases(
        _drop_redundant_rules(
            store(rules.filter(F.col("confidence") >= min_confidence))
        ),
        frequent_tokens,
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[ListRule], mined_rules: DataFrame | None = None
) -> DataFrame:
    """Classify each row's `url` by the matching list rule, falling back to the best mined rule and then to allow.

    Returns `page_id`, `host`, `path`, the list `rule`, the `verdict`, and the `mined_rule` with its `confidence`
    where one was applied. Mined rules rank by confidence, then support, then block before allow. If `mined_rules`
    is omitted, they are mined from the list's verdicts on these pages. A rule with `aliases` is reported using the
    URL's own tokens.

    A null or malformed URL has no host, path or tokens, and is allowed. Duplicate rows are preserved.
    """
    list_results = store(apply_list_rules(pages, rules))
    mined_rules = mine_url_rules(list_results) if mined_rules is None else mined_rules
    unmatched_urls = (
        list_results.filter(F.col("rule").isNull()).select("url").distinct()
    )
    original_tokens = F.sort_array(
        F.transform("matched.tokens", lambda token: F.col("own")[token])
    ).alias("tokens")
    rank_key = F.struct(
        "matched.confidence", "matched.support", "matched.verdict", original_tokens
    )
    best_matches = (
        _match_rules(
            _map_to_rule_tokens(unmatched_urls, mined_rules),
            mined_rules.drop("aliases"),
        )
        .groupBy("url")
        .agg(F.max(rank_key))
    )
    return join_on(list_results, best_matches.toDF("url", "best"), ["url"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("best.tokens", " & ").alias("mined_rule"),
        "best.confidence",
    )


def _find_frequent_tokens(urls: DataFrame, min_count: float) -> DataFrame:
    """Find the tokens in at least `min_count` URLs, grouping those that occur in exactly the same URLs.

    Each group has a representative `token` and its aliases in `others`. A group always fits in a single URL, which
    bounds the size of that array.
    """
    url_tokens = urls.select("url", "verdict", F.explode("tokens").alias("token"))
    token_stats = url_tokens.groupBy("token").agg(
        F.count("*"), F.bit_xor(F.xxhash64("url", "verdict"))
    )
    frequent_tokens = token_stats.toDF("token", "urls", "digest").filter(
        F.col("urls") >= min_count
    )
    groups = frequent_tokens.groupBy("urls", "digest").agg(
        F.min("token").alias("token"), F.collect_list("token").alias("all")
    )
    return groups.select(
        "token", "urls", F.array_remove("all", F.col("token")).alias("others")
    )


def _keep_representative_tokens(
    urls: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Restrict `tokens` to the representatives in the materialized `frequent_tokens`, most frequent first."""
    url_tokens = urls.select("url", "verdict", F.explode("tokens").alias("token"))
    url_tokens = url_tokens.join(
        broadcast_if_small(frequent_tokens.drop("others")), "token"
    )
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("urls", "token")), asc=False
    )["token"].alias("tokens")
    return url_tokens.groupBy("url", "verdict").agg(tokens_by_frequency).drop("url")


def _add_token_aliases(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("token", F.explode("tokens")).join(
        frequent_tokens, "token"
    )
    alias_pairs = F.transform(
        "others",
        lambda other: F.struct(
            other.alias("token"), F.col("token").alias("representative")
        ),
    )
    return rule_tokens.groupBy(*rules.columns).agg(
        F.sort_array(F.flatten(F.collect_list(alias_pairs))).alias("aliases")
    )


def _map_to_rule_tokens(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Tokenise each `url` and resolve aliases to the representatives in `rules`. `own` maps back to the originals."""
    alias_pairs = (
        F.col("aliases")
        if "aliases" in rules.columns
        else F.lit(None).cast(_ALIASES_SCHEMA)
    )
    aliases = store(rules.select(F.inline(alias_pairs)).distinct())
    url_tokens = urls.select(
        "url", F.explode(extract_url_tokens(F.col("url"))).alias("token")
    )
    url_tokens = url_tokens.join(broadcast_if_small(aliases), "token", "left")
    canonical_token = F.coalesce("representative", "token").alias("name")
    resolved_tokens = url_tokens.groupBy("url", canonical_token).agg(
        F.max("token").alias("own")
    )
    original_token_map = F.map_from_entries(
        F.collect_list(F.struct("name", "own"))
    ).alias("own")
    return (
        resolved_tokens.groupBy("url")
        .agg(original_token_map)
        .withColumn("tokens", F.map_keys("own"))
    )


def _find_frequent_itemsets(
    urls: DataFrame, min_count: float, max_size: int
) -> DataFrame:
    """Find candidate itemsets of up to `max_size` tokens in the materialized `urls`.

    The result is a superset of the itemsets that occur in at least `min_count` URLs with the same verdict.
    """
    baskets = store(_build_covering_baskets(urls, max_size))
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
        .fit(baskets)
        .freqItemsets
    )
    verdicts = F.lit([ALLOW, BLOCK])
    tokens = F.sort_array(F.array_except("items", verdicts)).alias("tokens")
    with_verdict = itemsets.filter(
        F.arrays_overlap("items", verdicts) & F.size("items").between(2, max_size + 1)
    )
    return with_verdict.select(tokens).distinct()


def _build_covering_baskets(urls: DataFrame, itemset_size: int) -> DataFrame:
    """Build small baskets of `items`, each with its URL's verdict, so any `itemset_size` tokens of a URL share one.

    FP-growth enumerates every frequent subset of a basket, which is exponential for a long URL. The tokens are
    therefore split into chunks, and each combination of `itemset_size` chunks becomes a basket; most URLs produce
    only one. This can overcount an itemset but never undercounts it.
    """
    num_chunks = F.greatest(
        F.ceil(F.size("tokens") / _TOKENS_PER_CHUNK).cast("int"), F.lit(itemset_size)
    )
    baskets = urls.select(
        "tokens", F.array("verdict").alias("items"), F.lit(-1).alias("run")
    )
    for remaining in range(itemset_size, 0, -1):
        baskets = baskets.withColumn(
            "run", F.explode(F.sequence(F.col("run") + 1, num_chunks - remaining))
        )
        chunk = F.slice(
            "tokens", F.col("run") * _TOKENS_PER_CHUNK + 1, _TOKENS_PER_CHUNK
        )
        baskets = baskets.withColumn("items", F.concat("items", chunk))
    return baskets.select("items")


def _count_itemset_verdicts(
    matches: DataFrame, tokens: Column, min_count: float
) -> DataFrame:
    """Count the `right` and `wrong` URLs per itemset and `verdict`, keeping rows with `right` >= `min_count`."""
    totals = matches.groupBy(tokens.alias("tokens")).agg(
        F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")
    )
    totals = totals.withColumn("verdict", F.explode(F.lit([ALLOW, BLOCK])))
    correct = F.when(F.col("verdict") == BLOCK, F.col("blocked")).otherwise(
        F.col("urls") - F.col("blocked")
    )
    itemset_counts = totals.select(
        "tokens",
        "verdict",
        correct.alias("right"),
        (F.col("urls") - correct).alias("wrong"),
    )
    return itemset_counts.filter(F.col("right") >= min_count)


def _extend_itemsets(
    itemset_counts: DataFrame, token_sets: DataFrame, min_count: float
) -> DataFrame:
    """Append counts for longer itemsets to the materialized seed counts, one token at a time until none can improve."""
    previous_level, current_level = (
        itemset_counts.filter(F.size("tokens") == size)
        for size in (_SEED_ITEMSET_SIZE - 1, _SEED_ITEMSET_SIZE)
    )
    while not (
        previous_level := store(
            _filter_improvable_itemsets(current_level, previous_level)
        )
    ).isEmpty():
        matches = _match_rules(
            token_sets, previous_level.select("tokens").distinct()
        ).withColumn("added", F.explode("tokens"))
        matches = matches.filter(F.col("added") > F.array_max("matched.tokens"))
        current_level = store(
            _count_itemset_verdicts(
                matches, F.array_append("matched.tokens", F.col("added")), min_count
            )
        )
        itemset_counts = itemset_counts.union(current_level)
    return itemset_counts


def _filter_improvable_itemsets(
    itemset_counts: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep the itemsets that still misclassify some URLs, but fewer than each of their immediate subsets.

    All of those subsets must be in `previous_level`. Pruning is safe because a token that excludes no misclassified
    URL here excludes none in a superset either, so the superset is at least as confident without it.
    """
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    exploded = itemset_counts.filter(F.col("wrong") > 0).withColumn(
        "part", F.explode(subsets)
    )
    subset_errors = previous_level.select(
        F.col("tokens").alias("part"), "verdict", F.col("wrong").alias("part_wrong")
    )
    improved = exploded.join(subset_errors, ["part", "verdict"]).filter(
        F.col("wrong") < F.col("part_wrong")
    )
    return (
        improved.groupBy(*itemset_counts.columns)
        .count()
        .filter(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of the row's, adding the rule as `matched`.

    An inverted index keys each rule by a single token, the one used by the fewest rules, so a row joins a rule at
    most once and is never compared with rules that share no token with it.
    """
    postings = rules.select(
        F.struct("*").alias("matched"), F.explode("tokens").alias("token")
    )
    postings = join_on(postings, postings.groupBy("token").count(), ["token"], "inner")
    index = store(
        postings.groupBy("matched").agg(
            F.min_by("token", F.struct("count", "token")).alias("token")
        )
    )
    candidates = df.withColumn("token", F.explode("tokens")).join(
        broadcast_if_small(index), "token"
    )
    return candidates.filter(F.size(F.array_except("matched.tokens", "tokens")) == 0)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    is_more_general = (F.size("matched.tokens") < F.size("tokens")) & (
        F.col("matched.verdict") == F.col("verdict")
    )
    redundant = _match_rules(rules, rules).filter(
        is_more_general & (F.col("matched.confidence") >= F.col("confidence"))
    )
    return rules.join(redundant.select("tokens"), "tokens", "left_anti")


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _prefixed_tokens(text: Column, prefix: str) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
    return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))
