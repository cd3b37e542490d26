"""Training vocabulary: token counts and the mapping from tokens to the model's symbol IDs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.runtime import store
from erario.operators.ordered import add_window_measures, rank

# Reserved symbol IDs for end-of-text and out-of-vocabulary words. Vocabulary words follow, sorted in byte order.
END, RARE, FIRST_WORD = 0, 1, 2
END_TOKEN = b""


@dataclass(frozen=True)
class Vocabulary:
    """Materialized `entries` (`token`, `count`, `symbol`), with total (`tokens`) and distinct (`types`) token counts.

    `ends` counts end-of-text tokens, `words` counts in-vocabulary words, and `word_tokens` counts their occurrences.
    """

    entries: DataFrame
    tokens: int
    types: int
    ends: int
    word_tokens: int
    words: int

    @classmethod
    def most_frequent(cls, counts: DataFrame, size: int | None = None) -> "Vocabulary":
        """Build from materialized token `counts`, keeping all words or the top `size`. Cutoff ties are excluded."""
        count = F.col("count")
        is_end = F.col("token") == END_TOKEN
        in_vocab = ~is_end
        if size is not None:
            histogram = (
                counts.filter(in_vocab)
                .groupBy("count")
                .agg(F.count("*"))
                .orderBy(count.desc())
                .limit(size)
                .toArrow()
            )
            top_counts = histogram[0].to_numpy()[
                np.cumsum(histogram[1].to_numpy()) <= size
            ]
            in_vocab &= (
                count >= int(top_counts.min()) if len(top_counts) else F.lit(False)
            )
        ranked = add_window_measures(
            counts.filter(in_vocab), [], ["token"], {"rank": rank()}
        )
        words = ranked.select(
            "token", "count", (F.col("rank") - 1 + FIRST_WORD).alias("symbol")
        )
        reserved = counts.filter(~in_vocab).select(
            "token", "count", F.when(is_end, END).otherwise(RARE)
        )
        totals = counts.agg(
            F.sum(count),
            F.count("*"),
            F.sum(F.when(is_end, count)),
            F.sum(F.when(in_vocab, count)),
            F.count_if(in_vocab),
        )
        return cls(
            store(words.union(reserved)), *(value or 0 for value in totals.first())
        )

    @property
    def size(self) -> int:
        """The number of symbols, including the reserved ones."""
        return FIRST_WORD + self.words

    @property
    def mass(self) -> int:
        """The add-one smoothing denominator: the sum of count + 1 over all token types and one unknown token."""
        return self.tokens + self.types + 1

    @property
    def symbol_mass(self) -> int:
        """Same as `mass`, but includes the end-of-text token even if the training corpus was empty."""
        return self.mass + (not self.ends)

    def unigram(self) -> DataFrame:
        """Return the unigram `probability` of each `symbol` with add-one (Laplace) smoothing."""
        symbol, end_mass = F.col("symbol"), self.ends + 1
        rare_mass = self.symbol_mass - end_mass - self.word_tokens - self.words
        words = self.entries.filter(symbol >= FIRST_WORD).select(
            symbol, (F.col("count") + 1).alias("mass")
        )
        reserved = self.entries.sparkSession.range(FIRST_WORD, numPartitions=1).toDF(
            "symbol"
        )
        masses = words.union(
            reserved.select(
                symbol, F.when(symbol == END, end_mass).otherwise(rare_mass)
            )
        )
        return masses.select(
            symbol, (F.col("mass") / self.symbol_mass).alias("probability")
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Replace each row's `token` with its `symbol` and training `count`."""
        symbol = F.coalesce(
            "symbol", F.when(F.col("token") == END_TOKEN, END).otherwise(RARE)
        )
        joined = df.join(self.entries.hint("merge"), "token", "left")
        return joined.withColumns(
            {"symbol": symbol, "count": F.zeroifnull("count")}
        ).drop("token")
