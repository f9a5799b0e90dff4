"""Command line: run one job over a folder of Parquet tables.

    python -m refrain <job> <tables_dir> [--model PATH] [--output PATH] [--show N]

Without ``--output`` the first rows are shown; with it the result is written as Parquet.
The session comes from ``spark-submit`` or the local defaults; set ``spark.checkpoint.dir`` to
a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from refrain.plans import corpus, feed, merge, numeric, quality, scoring, similar, text, training, trials
from refrain.streaming import requests

JOBS = {
    "prepare": corpus.prepare_training_corpus,
    "split-stats": corpus.corpus_split_stats,
    "labels": corpus.index_genre_labels,
    "dropped-rows": corpus.dropped_rows_report,
    "token-counts": text.genre_token_counts,
    "verses": text.text_to_verses,
    "verse-lengths": text.verse_length_stats,
    "vocabulary": text.approx_vocabulary_size,
    "top-words": text.top_words_per_genre,
    "stems": text.stem_words_job,
    "feed-check": feed.line_feed_validation,
    "feed-verses": feed.line_text_to_verses,
    "train": training.train_genre_classifier,
    "train-lines": training.train_line_verse_classifier,
    "tuning": training.tune_genre_model,
    "folds": training.fold_accuracy_table,
    "compare-classifiers": trials.compare_genre_classifiers,
    "backtest": trials.backtest_genre_model,
    "wrong-labels": trials.find_mislabelled_songs,
    "calibrate": trials.calibrated_probabilities,
    "split-near-text": corpus.split_by_near_text,
    "evaluate": training.evaluate_genre_accuracy,
    "confusion": training.confusion_matrix,
    "score": scoring.score_songs_batch,
    "score-lines": scoring.score_lyric_lines,
    "score-sheets": scoring.score_new_sheets,
    "fill-genres": scoring.fill_missing_genres,
    "score-stream": requests.score_requests_stream,
    "stream-counts": requests.predicted_genre_counts,
    "request-health": requests.request_health_stream,
    "drift": requests.predicted_genre_drift,
    "features": numeric.read_feature_table,
    "regression": numeric.train_regression_model,
    "cluster-counts": numeric.choose_cluster_count,
    "clusters": numeric.cluster_tracks,
    "cluster-profile": numeric.cluster_label_profile,
    "cluster-genres": numeric.cluster_genre_mix,
    "label-conflicts": quality.cover_label_conflicts,
    "similar-songs": similar.similar_songs,
    "explain": scoring.explain_genre_predictions,
    "merge": merge.merge_training_corpora,
    "leakage": quality.test_text_leakage,
}

SCORING = ("score", "score-lines", "score-sheets", "fill-genres", "score-stream", "explain")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m refrain", description="Run one job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <name>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--model", help="folder of a trained model, for scoring jobs; no training then takes place")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.model and args.job not in SCORING:
        parser.error(f"--model is for {', '.join(SCORING)}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"refrain-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **({"model_dir": args.model} if args.model else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
