"""Command line: list the jobs, or run one over a folder of tables.

    python -m pillbox list
    python -m pillbox run daily_sales_summary /data/shop --out /data/reports/daily_sales_summary
    python -m pillbox run search_orders /data/shop --param status=pending --param limit=50 --show 20
"""

from __future__ import annotations

import argparse
import inspect

from pillbox.plans import jobs
from pillbox.session import build_session


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out.append(name)
    return sorted(out)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pillbox")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}")
    spark = build_session(args.master)
    params = dict(p.split("=", 1) for p in args.param)
    df = getattr(jobs, args.job)(spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
