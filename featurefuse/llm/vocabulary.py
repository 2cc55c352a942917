"""Per-language vocabularies stored as finite-state transducers, and term counting with them.

Frequent terms are sorted by language and byte order, then assigned consecutive ordinals. Each range
of ``shard_terms`` ordinals within a language forms a shard, whose transducer is built by one task.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.batches import map_slices
from featurefuse.llm.terms import (
    COUNT_BATCH_BYTES,
    count_document_frequencies,
    split_terms,
    count_pairs,
)
from featurefuse.llm.transducer import ABSENT, Transducer
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.ranking import with_index
from featurefuse.runtime.scratch import Materializer
from featurefuse.runtime.sizing import get_shuffle_partitions

SHARD_TERMS = 16_384
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_ROUTING_PREFIX_BYTES = 6
_ROWS_PER_WALK = 500_000
_COUNTS_SCHEMA = "lang string, source string, ordinal long, n long"
_SHARDS_SCHEMA = (
    "lang string, first long, size long, first_term binary, transducer binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary: ``terms`` (lang, term, ordinal) and ``shards`` (one per transducer)."""

    terms: DataFrame
    shards: DataFrame
    shard_terms: int

    @classmethod
    def build(
        cls,
        texts_df: DataFrame,
        min_documents: int,
        materialize: Materializer,
        shard_terms: int = SHARD_TERMS,
    ) -> Vocabulary:
        """Build a vocabulary of terms found in at least ``min_documents`` texts of their ``lang``."""
        partial_counts = map_slices(
            texts_df.select("lang", "text"),
            lambda langs, contents: count_document_frequencies(
                langs, split_terms(contents)
            ),
            "lang string, term binary, n long",
            COUNT_BATCH_BYTES,
        )
        doc_freqs = partial_counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
        frequent_terms = materialize(
            doc_freqs.filter(F.col("n") >= min_documents).drop("n")
        )
        terms = with_index(frequent_terms, ["lang", "term"], "ordinal")
        sharded_df = terms.withColumn("shard", _ordinal_bucket("ordinal", shard_terms))
        partitioned_df = sharded_df.repartition(
            get_shuffle_partitions(texts_df.sparkSession), "lang", "shard"
        )
        shards = partitioned_df.groupBy("lang", "shard").applyInArrow(
            _build_shard, _SHARDS_SCHEMA
        )
        return cls(terms, materialize(shards), shard_terms)

    def shard_of(self, ordinal_col: str) -> Column:
        """Return the number of the shard that holds an ordinal within its language."""
        return _ordinal_bucket(ordinal_col, self.shard_terms)

    def count(
        self,
        texts_df: DataFrame,
        materialize: Materializer,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Count the occurrences ``n`` of each ``ordinal`` per ``lang`` and ``source``.

        The transducers are broadcast if their total size is at most ``max_broadcast_bytes``.
        Otherwise, terms are shuffled to their shard's transducer. Both give the same counts.
        """
        shard_bytes = (
            F.length("transducer") + F.length("first_term") + F.octet_length("lang")
        )
        if (
            self.shards.agg(F.zeroifnull(F.sum(shard_bytes))).first()[0]
            <= max_broadcast_bytes
        ):
            partial_counts = self._count_at_texts(
                texts_df.select("lang", "source", "text")
            )
        else:
            partial_counts = self._count_at_shards(
                texts_df.select("lang", "source", "text"), materialize
            )
        return partial_counts.groupBy("lang", "source", "ordinal").agg(
            F.sum("n").alias("n")
        )

    def _count_at_texts(self, texts_df: DataFrame) -> DataFrame:
        shards_by_lang = defaultdict(list)
        for lang, first_ordinal, _, first_term, serialized in sorted(
            self.shards.collect()
        ):
            shards_by_lang[lang].append((first_ordinal, first_term, serialized))
        broadcast_shards = texts_df.sparkSession.sparkContext.broadcast(
            dict(shards_by_lang)
        )

        def count_batch(langs: pa.Array, sources: pa.Array, contents: pa.Array) -> list:
            results = [np.empty((3, 0), np.int64)]
            for lang in broadcast_shards.value.keys() & set(langs.to_pylist()):
                rows = np.flatnonzero(pc.equal(langs, lang))
                tokens = split_terms(contents.take(rows))
                lang_sources = sources.take(rows)
                ordinals = _lookup_ordinals(
                    broadcast_shards.value[lang], tokens.distinct
                )
                text_idx, term_idx, n = count_pairs(
                    pc.index_in(lang_sources, lang_sources).to_numpy()[tokens.owners],
                    tokens.which,
                )
                results.append(
                    np.array([rows[text_idx], ordinals[term_idx], n])[
                        :, ordinals[term_idx] != ABSENT
                    ]
                )
            rows, ordinals, counts = np.hstack(results)
            return [langs.take(rows), sources.take(rows), ordinals, counts]

        return map_slices(texts_df, count_batch, _COUNTS_SCHEMA, COUNT_BATCH_BYTES)

    def _count_at_shards(
        self, texts_df: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Count terms by routing each to its shard by prefix, salting hot shards to limit skew."""
        schema = "lang string, source string, term binary, n long"
        partial_counts = map_slices(
            texts_df, _count_all_terms, schema, COUNT_BATCH_BYTES
        )
        term_counts = partial_counts.groupBy("lang", "source", "term").agg(
            F.sum("n").alias("n")
        )
        prefix = F.substring("term", 1, _ROUTING_PREFIX_BYTES).alias("route")
        shard_key = F.struct("lang", self.shard_of("ordinal").alias("number")).alias(
            "shard"
        )
        routes_df = self.terms.groupBy("lang", prefix, shard_key).agg(
            F.min("term").alias("low"), F.max("term").alias("high")
        )
        joined_df = term_counts.select("*", prefix).join(routes_df, ["lang", "route"])
        routed_df = materialize(
            joined_df.filter("term BETWEEN low AND high").select(
                "shard", *term_counts.columns
            )
        )
        n_salts = F.ceil(F.count("*") / _ROWS_PER_WALK).alias("pieces")
        salt_counts = materialize(routed_df.groupBy("shard").agg(n_salts))
        salt = F.pmod(F.xxhash64("source", "term"), "pieces").alias("piece")
        salted_df = balanced_join(routed_df, salt_counts, "shard").select(
            *routed_df.columns, salt
        )
        shards = self.shards.withColumnRenamed("first", "ordinal").select(
            "*", shard_key
        )
        replicated_shards = shards.join(salt_counts, "shard").selectExpr(
            "shard",
            "ordinal AS first",
            "transducer",
            "explode(sequence(0L, pieces - 1)) AS piece",
        )
        cogrouped = salted_df.groupBy("shard", "piece").cogroup(
            replicated_shards.groupBy("shard", "piece")
        )
        return cogrouped.applyInArrow(_map_counts_to_ordinals, _COUNTS_SCHEMA)


def _ordinal_bucket(ordinal_col: str, bucket_size: int) -> Column:
    return F.expr(f"{ordinal_col} div {bucket_size}")


def _build_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("ordinal")
    shard = {
        "lang": rows["lang"][:1],
        "first": rows["ordinal"][:1],
        "size": [len(rows)],
        "first_term": rows["term"][:1],
        "transducer": [Transducer.build(rows["term"].to_pylist()).to_bytes()],
    }
    return pa.table(shard)


def _lookup_ordinals(
    shards: list[tuple[int, bytes, bytes]], terms: pa.BinaryArray
) -> np.ndarray:
    """Binary search a language's shards by first term, then look up each term in its shard."""
    first_terms = pa.array([shard[1] for shard in shards])
    shard_idx = np.zeros(len(terms), np.int32)
    for power in reversed(range((len(shards) - 1).bit_length())):
        probe = np.minimum(shard_idx + 2**power, len(shards) - 1)
        shard_idx = np.where(
            pc.greater_equal(terms, first_terms.take(probe)), probe, shard_idx
        )
    ordinals = np.empty(len(terms), np.int64)
    order = shard_idx.argsort()
    ends = np.bincount(shard_idx, minlength=len(shards)).cumsum()
    for (first_ordinal, _, serialized), rows in zip(shards, np.split(order, ends)):
        if len(rows):
            local_ordinals = Transducer.from_bytes(serialized).ordinals(
                terms.take(rows)
            )
            ordinals[rows] = np.where(
                local_ordinals == ABSENT, ABSENT, first_ordinal + local_ordinals
            )
    return ordinals


def _count_all_terms(langs: pa.Array, sources: pa.Array, contents: pa.Array) -> list:
    first_row_by_key: dict[tuple, int] = {}
    group_keys = enumerate(zip(langs.to_pylist(), sources.to_pylist()))
    group_ids = np.array(
        [first_row_by_key.setdefault(key, row) for row, key in group_keys]
    )
    tokens = split_terms(contents)
    rows, terms, counts = count_pairs(group_ids[tokens.owners], tokens.which)
    return [langs.take(rows), sources.take(rows), tokens.distinct.take(terms), counts]


def _map_counts_to_ordinals(counts: pa.Table, shard: pa.Table) -> pa.Table:
    transducer = Transducer.from_bytes(shard["transducer"][0].as_py())
    local_ordinals = transducer.ordinals(counts["term"].combine_chunks())
    ordinals = pa.array(shard["first"][0].as_py() + local_ordinals)
    matched = counts.append_column("ordinal", ordinals).filter(local_ordinals != ABSENT)
    return matched.select(["lang", "source", "ordinal", "n"])
