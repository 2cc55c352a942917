"""Convert raw documents to token ids: language ID, dedup, PII masking, source mixing and BPE."""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from featurefuse.llm import recipe, stages
from featurefuse.runtime.scratch import materialize, temporary_tables
from featurefuse.runtime.session import build_session
from featurefuse.sources.tables import write_table

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("pii", stages.mask_pii),
    ("source_mix", stages.mix_sources),
    ("bpe", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor never
    recomputes an earlier stage. A checkpoint is deleted once the next stage has finished.
    """
    docs, (last_name, last_stage) = recipe.read_documents(spark, sf_dir), STAGES[-1]
    with ExitStack() as input_stack:
        for _, stage in STAGES[:-1]:
            with ExitStack() as output_stack:
                checkpoint = output_stack.enter_context(temporary_tables(spark))
                docs = checkpoint(stage(spark, docs, sf_dir))
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="where to write the token ids")
    args = parser.parse_args()
    write_table(run(build_session(), args.data_dir), args.out)


if __name__ == "__main__":
    main()
