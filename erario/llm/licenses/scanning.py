"""Scan every paragraph of a corpus for license notices in a single pass, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import (
    ALPHANUMERIC_TABLE,
    Words,
    flatten_text_bytes,
    split_batches,
)
from erario.llm.documents import document_id, valid_utf8_text, text_or_empty
from erario.llm.licenses.classifier import LicenseClassifier
from erario.llm.licenses.templates import Templates, build_standard_templates
from erario.llm.runtime import Batches, map_batches

UNKNOWN_LICENSE = "unknown"

_MAX_EXAMPLE_CHARS = 1000
_MATCH_SCHEMA = "start: long, end: long, family: string, probability: double, template: string, similarity: double"
_MATCH_ARROW_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("family", pa.string()),
        ("probability", pa.float64()),
        ("template", pa.string()),
        ("similarity", pa.float64()),
    ]
)


def train_license_model(
    docs: DataFrame,
    templates: Templates | None = None,
    max_background: int = 3000,
    seed: int = 0,
) -> LicenseClassifier:
    """Train a classifier on per-family `templates`, sampling up to `max_background` lines of `docs` as negatives."""
    sample_key = F.pmod(
        F.xxhash64(document_id(), text_or_empty(), F.lit(seed)),
        F.lit(max(docs.count(), 1)),
    ).alias("draw")
    lines = F.split(valid_utf8_text(), "\n")
    line = F.left(
        F.get(lines, (sample_key % F.size(lines)).cast("int")),
        F.lit(_MAX_EXAMPLE_CHARS),
    ).alias("line")
    sample = (
        docs.filter(sample_key < max_background)
        .select(sample_key, line)
        .distinct()
        .orderBy("draw", "line")
    )
    background = sample.limit(max_background).toArrow()["line"].to_pylist()
    return LicenseClassifier(templates or build_standard_templates(), background, seed)


def scan_licenses(
    docs: DataFrame, model: LicenseClassifier | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `license`, the sorted confirmed `families`, `n_paragraphs` and `findings` for each row.

    A paragraph ends at a blank line or at a line break that follows a sentence. Each finding is a paragraph (byte
    offsets `start` to `end`) with its predicted `family` and `probability`. Its `similarity` is the fraction of bigrams
    in the family's best-matching `template` that the paragraph contains; at least `min_similarity` confirms it.

    `license` is the most probable confirmed family, with ties going to the name that sorts last. It is "unknown" if no
    family is confirmed, including for null and empty texts. Rows are classified independently. If no `model` is given,
    one is trained on the standard templates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or train_license_model(docs)
    )
    scanned = map_batches(
        docs.select(document_id(), text_or_empty().alias("text")),
        partial(_scan, model=broadcast_model),
        f"doc_id long, n_paragraphs long, findings array<struct<{_MATCH_SCHEMA}>>",
    )
    confirmed = F.filter(
        "findings", lambda finding: finding["similarity"] >= min_similarity
    )
    best_match = F.array_max(
        F.transform(
            confirmed,
            lambda finding: F.struct(finding["probability"], finding["family"]),
        )
    )
    return scanned.select(
        "doc_id",
        F.coalesce(best_match["family"], F.lit(UNKNOWN_LICENSE)).alias("license"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
        "n_paragraphs",
        "findings",
    )


def _scan(batches: Batches, model: Broadcast) -> Batches:
    for batch in split_batches(batches, "text", max_bytes=1 << 19):
        data, offsets = flatten_text_bytes(pc.ascii_lower(batch["text"]))
        paragraph_offsets = np.union1d(offsets, _find_paragraph_breaks(data, offsets))
        words = Words.find(data, paragraph_offsets, ALPHANUMERIC_TABLE)
        row_indices = offsets.searchsorted(paragraph_offsets[:-1], "right") - 1
        findings = [[] for _ in range(len(batch))]
        for paragraph, *finding in model.value.classify(words):
            span = (
                paragraph_offsets[paragraph : paragraph + 2]
                - offsets[row_indices[paragraph]]
            )
            findings[row_indices[paragraph]].append((*span.tolist(), *finding))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_paragraphs": np.bincount(
                    row_indices[np.diff(words.bounds) > 0], minlength=len(batch)
                ),
                "findings": pa.array(findings, pa.list_(_MATCH_ARROW_TYPE)),
            }
        )


def _find_paragraph_breaks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return paragraph start offsets within texts. Mid-sentence line breaks are ignored, as most notices wrap lines."""
    newlines = np.flatnonzero(data == ord("\n"))
    text_starts = offsets[offsets.searchsorted(newlines, "right") - 1]
    prev_char_idx = np.maximum(
        newlines - 1 - (data[newlines - 1] == ord("\r")), text_starts
    )
    return newlines[np.isin(data[prev_char_idx], list(b".!?\n"))] + 1
