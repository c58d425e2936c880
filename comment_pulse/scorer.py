"""Score a message log continuously, until stopped.

    python -m comment_pulse.scorer /shared/state --model /shared/models/sentiment --every "30 seconds"

The folder is that of the crawl application (see ``comment_pulse.plans.application``):
records below its ``log`` are scored into its ``index``, rejected ones go to ``rejects``.
An interrupt or a termination signal ends the scorer after the batch at hand; started
again, it goes on from its checkpoint.
"""

from __future__ import annotations

import argparse
import os
import signal
import sys
import threading

from pyspark.ml import PipelineModel

from comment_pulse.plans.application import CHECKPOINT, INDEX, LOG, REJECTS
from comment_pulse.session import build_session
from comment_pulse.sources.feed_log import read_published_stream
from comment_pulse.streaming.jobs import start_scoring

WAIT_SECONDS = 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m comment_pulse.scorer", description=__doc__.split("\n\n")[0])
    parser.add_argument("state_dir", help="folder that holds the log, the index and the checkpoint")
    parser.add_argument("--model", required=True, help="folder of the trained model")
    parser.add_argument("--every", default="30 seconds", help="time between two batches")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    stopped = threading.Event()
    spark = build_session("comment-pulse-scorer", master=args.master)
    for sign in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sign, lambda *_: stopped.set())
    place = lambda name: os.path.join(args.state_dir, name)
    query = start_scoring(read_published_stream(spark, place(LOG)), PipelineModel.load(args.model), place(INDEX),
                          place(REJECTS), place(CHECKPOINT), args.every)
    while query.isActive and not stopped.is_set():
        query.awaitTermination(WAIT_SECONDS)  # raises if the query failed
    while query.isActive and query.status["isTriggerActive"]:
        query.awaitTermination(WAIT_SECONDS)
    query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
