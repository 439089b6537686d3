"""Run one job of the catalog from the command line.

    python -m sunledger JOB FOLDER [--out PATH] [--show N] [--master local[8]]

``FOLDER`` holds the tables as ``<name>.parquet``.  With ``--out`` the result
is written as Parquet to ``PATH``; otherwise its first rows are shown.  Jobs
that stage writes need ``spark.checkpoint.dir`` (``--checkpoint-dir``), a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from sunledger import catalog, session


def jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(catalog).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == catalog.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
        and name != "latest_meter_sample"
    }


def main(argv=None) -> None:
    known = jobs()
    p = argparse.ArgumentParser(prog="python -m sunledger", description="Run a sunledger job over a folder of tables.")
    p.add_argument("job", choices=sorted(known))
    p.add_argument("folder")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    p.add_argument("--checkpoint-dir", help="shared folder for staged writes and stream checkpoints")
    args = p.parse_args(argv)

    spark = session.build_session(master=args.master, checkpoint_folder=args.checkpoint_dir)
    df = known[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
