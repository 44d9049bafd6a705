r"""Run one named job from the command line and save its result as Parquet.

    spark-submit sectio/cli.py align_sections /data/tables /data/out/alignment
    python -m sectio.cli multilingual_rules /data/tables /data/out/rules --param min_support=0.0002
    python -m sectio.cli mine_basket_files /data/baskets /data/out/rules
    python -m sectio.cli dump_files_to_alignment /data/tables /data/out/alignment --param entity_dump=/dumps/entities.json.bz2 \
        --pages enwiki=/dumps/enwiki.xml.bz2 --pages dewiki=/dumps/dewiki.xml.bz2

The session comes from ``spark-submit`` (master, memory, ``spark.checkpoint.dir``);
jobs that write intermediate stages put them under the checkpoint directory,
which must be shared storage on a cluster.  ``--param name=value`` passes a
keyword argument to the job (numbers are parsed, everything else stays text);
``--pages edition=path`` names an edition's page dump for jobs that read dumps.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sectio.plans import jobs


def job_names() -> list[str]:
    """Public job functions of ``sectio.plans.jobs``: they take the session and a folder first."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] in (["spark", "data_dir"], ["spark", "path"]):
            out.append(name)
    return sorted(out)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one section-mining job and save its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the input: Parquet tables, or text for mine_basket_files")
    parser.add_argument("out", help="output path for the result table (must not exist)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--pages", action="append", default=[], metavar="EDITION=PATH")
    args = parser.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.pages:
        kwargs["page_dumps"] = dict(p.split("=", 1) for p in args.pages)
    spark = SparkSession.builder.appName(f"sectio-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **kwargs)
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
