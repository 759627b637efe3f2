"""Run a job from the command line.

    python -m tallybus list
    python -m tallybus run top_words /data/tables --show 10
    python -m tallybus run word_counts /data/tables --output /data/out/word_counts

``run`` builds a session with the library's recommended settings (pass
``--master`` for local runs; on a cluster, ``spark-submit`` supplies it), runs
the job over the tables folder and either shows rows or writes Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tallybus.plans import approx, chat, envelopes, learning, records, requests, streams, words

MODULES = (words, records, approx, chat, envelopes, requests, streams, learning)


def jobs() -> dict:
    """Every public job: functions of ``(spark, base_dir, ...)`` in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallybus")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    from tallybus.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
