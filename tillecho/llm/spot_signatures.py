"""Document fingerprinting based on SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A signature combines a stopword (the anchor) with the content words that follow it. Stopwords are frequent in prose
and rare in menus and ads, so signatures capture a page's main content. The Jaccard similarity of two sets is bounded
by their size ratio, which allows most comparisons to be pruned. This module uses only built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.functions.constants import let
from tillecho.llm.columns import record, sanitize_text, with_struct_fields
from tillecho.operators.joins import lookup_join

# The most frequent stopwords in English, French, German and Spanish.
COMMON_WORDS = tuple("""
    a an and are as be by for from in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ROUNDING_TOLERANCE = 1e-9


class Matches(NamedTuple):
    """Result of `SpotSigs.match`.

    `members` (doc_id, class_id) groups documents with identical signature sets into classes, and
    `links` (class_a, class_b, jaccard) lists pairs of similar classes.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and a chain of `chain_length` content words, with stride `spot_distance`.

    Runs of up to `max_gap` words without an anchor, such as menus, are skipped.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    max_gap: int = 24

    def signatures(self, text: Column | str) -> Column:
        """Return the sorted, distinct signature hashes of the full text, ignoring case and punctuation.

        The start of the text also acts as an anchor. In gaps longer than `max_gap`, and in text without stopwords,
        a chain starts at every word, so lists and other languages remain distinguishable even with a shared footer.
        Text that is null, empty or has no words yields no signatures.
        """

        def get_chain(content: Column, start: Column) -> list[Column]:
            return [
                F.get(content, start + (n * self.spot_distance - 1))
                for n in range(1, self.chain_length + 1)
            ]

        def find_long_gap_positions(
            anchor_positions: Column, n_content: Column
        ) -> Column:
            gap_limit = F.when(F.size(anchor_positions) > 0, self.max_gap).otherwise(0)

            def expand_gap(gap_index: Column) -> Column:
                start = F.coalesce(
                    F.get(anchor_positions, gap_index - 1) - (gap_index - 1), F.lit(0)
                )
                end = F.coalesce(
                    F.get(anchor_positions, gap_index) - gap_index, n_content
                )
                return F.when(end - start > gap_limit, F.sequence(start, end - 1))

            return F.flatten(
                F.array_compact(
                    F.transform(
                        F.sequence(F.lit(0), F.size(anchor_positions)), expand_gap
                    )
                )
            )

        def hash_chains(
            words: Column, anchor_positions: Column, content: Column
        ) -> Column:
            # An anchor at index `pos` with n earlier anchors is preceded by `pos - n` content words.
            anchored = F.transform(
                anchor_positions,
                lambda pos, n: F.xxhash64(words[pos], *get_chain(content, pos - n)),
            )
            text_start = F.array_repeat(F.lit(0), F.least(F.size(content), F.lit(1)))
            unanchored = F.concat(
                text_start, find_long_gap_positions(anchor_positions, F.size(content))
            )
            return F.array_union(
                anchored,
                F.transform(
                    unanchored, lambda pos: F.xxhash64(*get_chain(content, pos))
                ),
            )

        def build_signatures(words: Column) -> Column:
            positions = F.transform(
                words,
                lambda word, pos: F.when(word.isin(*self.anchors), pos).otherwise(-1),
            )
            parts = record(
                spots=F.array_remove(positions, -1),
                content=F.filter(words, lambda w: ~w.isin(*self.anchors)),
            )
            return let(
                parts,
                lambda fields: hash_chains(words, fields["spots"], fields["content"]),
            )

        return F.sort_array(
            let(
                F.regexp_extract_all(
                    F.lower(sanitize_text(text)), F.lit(_TOKEN_PATTERN), 0
                ),
                build_signatures,
            )
        )

    def compare(
        self, df: DataFrame, other_cols: Mapping[str, str], floor: float = 0.1
    ) -> DataFrame:
        """Compare `text` with other text columns in the same row, given as {name: column}, without a shuffle.

        Adds `signatures` and, for each name, `<name>_signatures` and the `pruned_jaccard` score `near_<name>`.
        All rows are preserved, including duplicates.
        """
        other_sets = {
            f"{name}_signatures": self.signatures(column)
            for name, column in other_cols.items()
        }
        scores = {
            f"near_{name}": pruned_jaccard(
                F.col("signatures"), F.col(f"{name}_signatures"), floor
            )
            for name in other_cols
        }
        return with_struct_fields(
            df, record(signatures=self.signatures("text"), **other_sets)
        ).withColumns(scores)

    def match(self, docs: DataFrame, threshold: float = 0.8) -> Matches:
        """Find all documents whose signature sets have a Jaccard similarity of at least `threshold`.

        Rows with identical signature sets form a class, identified by its smallest non-null id. Texts without
        signatures form one class. Each pair of similar classes appears once, with the smaller id first.
        """
        doc_signatures = materialize(
            docs.select("doc_id", self.signatures("text").alias("signatures"))
        )
        doc_signatures = doc_signatures.withColumn(
            "digest", F.unhex(F.md5(as_hex(F.col("signatures"))))
        )
        classes = materialize(
            doc_signatures.groupBy("digest").agg(
                F.min("doc_id").alias("class_id"),
                F.first("signatures").alias("signatures"),
            )
        )
        pairs = _candidate_pairs(classes, threshold)
        for side in ("a", "b"):
            sets = classes.select(
                F.col("digest").alias(side),
                F.struct("class_id", "signatures").alias(f"set_{side}"),
            )
            pairs = lookup_join(pairs, sets, [side], "inner")
        ids = F.sort_array(F.array("set_a.class_id", "set_b.class_id"))
        jaccard = pruned_jaccard(
            F.col("set_a.signatures"), F.col("set_b.signatures"), threshold
        )
        links = with_struct_fields(
            pairs, record(class_a=ids[0], class_b=ids[1], jaccard=jaccard)
        )
        members = lookup_join(
            doc_signatures.select("doc_id", "digest"),
            classes.select("digest", "class_id"),
            ["digest"],
        )
        return Matches(
            members.select("doc_id", "class_id"),
            links.filter(F.col("jaccard") >= threshold).select(
                "class_a", "class_b", "jaccard"
            ),
        )


def as_hex(signatures: Column) -> Column:
    """Serialize a signature set as comma-separated hex, for storage or display as the document's fingerprint."""
    return F.concat_ws(",", F.transform(signatures, lambda signature: F.hex(signature)))


def length_partition(length: Column, threshold: float) -> Column:
    """Partition set sizes geometrically, so sets with similarity >= `threshold` get the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("a threshold of likeness must be above 0 and at most 1")
    return F.floor(
        F.log(F.greatest(length, F.lit(1)))
        / (_ROUNDING_TOLERANCE - math.log(threshold))
    )


def pruned_jaccard(a: Column, b: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets: 0 if their sizes rule out reaching `threshold`, 1 if both are empty."""
    min_size = F.least(F.size(a), F.size(b))
    max_size = F.greatest(F.size(a), F.size(b))
    is_nonadjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        > 1
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(is_nonadjacent | (min_size / max_size < threshold), 0.0)
        .otherwise(
            let(
                F.size(F.array_intersect(a, b)),
                lambda overlap: overlap / (min_size + max_size - overlap),
            )
        )
    )


def _candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate digest pairs using length filtering and prefix filtering.

    Sets that meet the threshold must share a signature within their rarest `1 - threshold` fraction. Indexing only
    that prefix excludes boilerplate signatures, which would otherwise pair up all pages of a site.
    """
    with_length = classes.withColumn("length", F.size("signatures"))
    postings = with_length.select(
        "digest", "length", F.explode("signatures").alias("signature")
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter(F.col("count") > 1)
    )
    length = F.col("length")
    partition = length_partition(F.col("length"), threshold)
    frequency_window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_first("count"), "signature"
    )
    index = materialize(
        lookup_join(postings, shared_signatures, ["signature"])
        .withColumn("n_rarer", F.row_number().over(frequency_window) - 1)
        .filter(
            F.col("count").isNotNull()
            & (F.col("n_rarer") <= length * (1 - threshold + _ROUNDING_TOLERANCE))
        )
        .select(
            "signature",
            partition.alias("partition"),
            F.struct("length", "digest").alias("longer"),
        )
    )
    probe_partition = F.explode(F.array(F.col("partition"), F.col("partition") + 1))
    probes = index.select(
        "signature",
        probe_partition.alias("partition"),
        F.col("longer").alias("shorter"),
    )
    return materialize(
        lookup_join(probes, index, ["signature", "partition"], "inner")
        .filter(
            (F.col("shorter") < F.col("longer"))
            & (F.col("shorter.length") / F.col("longer.length") >= threshold)
        )
        .select(F.col("shorter.digest").alias("a"), F.col("longer.digest").alias("b"))
        .distinct()
    )
