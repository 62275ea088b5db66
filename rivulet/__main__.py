"""Command line: check or run pipeline specs.

    python -m rivulet validate spec.json [spec2.json ...]
    python -m rivulet run spec.json [--until-caught-up]

``validate`` prints each file's first broken rule (or "ok") and exits
non-zero when any spec is invalid; it needs no Spark session.  ``run``
starts the spec's query in the session ``spark-submit`` or the environment
provides and blocks until it stops; ``--until-caught-up`` replaces the
spec's trigger by ``availableNow``, so the run ends once the input is
processed.
"""

from __future__ import annotations

import argparse
import json
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet")
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("validate", help="check specs without running them")
    v.add_argument("specs", nargs="+")
    r = sub.add_parser("run", help="start a spec's streaming query")
    r.add_argument("spec")
    r.add_argument("--until-caught-up", action="store_true")
    args = parser.parse_args(argv)

    from rivulet.plans.spec import spec_error

    if args.command == "validate":
        bad = 0
        for path in args.specs:
            with open(path) as f:
                err = spec_error(f.read())
            print(f"{path}: {err or 'ok'}")
            bad += err is not None
        return 1 if bad else 0

    with open(args.spec) as f:
        text = f.read()
    err = spec_error(text)
    if err:
        print(f"{args.spec}: {err}", file=sys.stderr)
        return 1
    from pyspark.sql import SparkSession

    from rivulet.plans.pipeline import start_pipeline

    spark = SparkSession.builder.getOrCreate()
    trigger = {"availableNow": True} if args.until_caught_up else None
    query = start_pipeline(spark, json.loads(text), wait=True, trigger=trigger)
    print(json.dumps({"name": query.name, "id": str(query.id), "runId": str(query.runId)}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
