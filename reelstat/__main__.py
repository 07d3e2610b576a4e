"""Command line: run an analysis over a folder of parquet tables.

    python -m reelstat list
    python -m reelstat run <name> --data DIR [--out DIR] [--show N]
    python -m reelstat report --data DIR --out DIR
    python -m reelstat import --exports DIR --out DIR

``import`` turns the text exports ratings.dat and movies.dat into tables.

``run`` writes the result as parquet when ``--out`` is given, else prints it.
"""

from __future__ import annotations

import argparse
import sys

from reelstat.plans import (backtest, bias, explore, factorisation, history, ingest, matrix, newcomers, recommend,
                            refresh, report, splitting, structure)
from reelstat.session import get_session
from reelstat.sources import import_exports

MODULES = [history, explore, splitting, bias, structure, factorisation, ingest, report, backtest, refresh, recommend, newcomers, matrix]


def analyses() -> dict:
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2):
                out[name] = fn
    return out


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="reelstat")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("name")
    r.add_argument("--data", required=True)
    r.add_argument("--out")
    r.add_argument("--show", type=int, default=20)
    rep = sub.add_parser("report")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    imp = sub.add_parser("import")
    imp.add_argument("--exports", required=True)
    imp.add_argument("--out", required=True)
    args = p.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(analyses().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = get_session()
    if args.cmd == "report":
        report.write_analysis(spark, args.data, args.out).show(truncate=False)
        return 0
    if args.cmd == "import":
        import_exports(spark, args.exports, args.out).show(truncate=False)
        return 0
    df = analyses()[args.name](spark, args.data)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
