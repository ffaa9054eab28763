"""Command line: topics of a MediaWiki XML dump.

    python -m topiary dump.xml --stop-words stop_words.parquet
    PYTHONPATH=. spark-submit topiary/__main__.py /data/enwiki-pages-articles.xml.bz2 --topics 10

Prints each topic's heaviest terms with their weights, then the corpus statistics.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from topiary.operators import topics as tp
from topiary.operators.vocabulary import DEFAULT_VOCAB_SIZE
from topiary.plans.wiki import topic_report_from_dump_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="topiary", description="Find the topics of a MediaWiki XML dump.")
    parser.add_argument("dump", help="XML dump file, folder or glob (plain or compressed)")
    parser.add_argument("--stop-words", help="Parquet table with a 'word' column (default: Spark's English list)")
    parser.add_argument("--topics", type=int, default=tp.DEFAULT_K)
    parser.add_argument("--iterations", type=int, default=tp.DEFAULT_MAX_ITER)
    parser.add_argument("--vocab-size", type=int, default=DEFAULT_VOCAB_SIZE)
    parser.add_argument("--terms", type=int, default=tp.DEFAULT_TERMS_PER_TOPIC, help="terms shown per topic")
    parser.add_argument("--seed", type=int, default=tp.DEFAULT_SEED)
    parser.add_argument("--report-dir", help="folder for the statistics and quarantined pages")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("topiary").getOrCreate()
    stop_words = spark.read.parquet(args.stop_words) if args.stop_words else None
    report = topic_report_from_dump_files(
        spark,
        args.dump,
        stop_words=stop_words,
        k=args.topics,
        max_iter=args.iterations,
        vocab_size=args.vocab_size,
        seed=args.seed,
        terms_per_topic=args.terms,
        report_dir=args.report_dir,
    )
    current = None
    for row in report.topics.orderBy("topic", "rank").collect():
        if row.topic != current:
            if current is not None:
                print()
            print(f"Topic {row.topic}:")
            current = row.topic
        print(f"{row.term} {row.weight}")
    stats = report.stats.collect()[0]
    print()
    print(f"Corpus size: {stats.corpus_size}")
    print(f"Vocabulary size: {stats.vocab_size}")
    print(f"Nonzero vector entries: {stats.nonzero_entries}")
    print(f"Token occurrences: {stats.token_occurrences}")


if __name__ == "__main__":
    main()
