"""Run one job from the command line.

    python -m slotwise JOB ROOT [--param NAME=VALUE ...] [--output PATH] [--master URL]

ROOT is the folder holding the tables.  Parameters are passed to the job
by name (for example ``--param as_of="2025-03-25 12:00:00" --param days=14``).
With ``--output`` the result is written there as parquet (the folder must
not exist yet); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from slotwise.plans import jobs
from slotwise.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def _value(text: str):
    if text.lstrip("-").isdigit():
        return int(text)
    if text in ("true", "false"):
        return text == "true"
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m slotwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
