"""Extract loadable CSV members of usable deliveries into ``root/<Year>/<member>``.

When several deliveries supply the same path, the later fetch (then the larger
delivery id) wins.  Winners are chosen in Spark; each task then opens the ZIPs
of its deliveries once and writes their winning members.  Files are written
under a temporary name and renamed into place; a small marker beside each file
records the delivery it came from, so a rerun skips files already extracted
from the same delivery.  Member names with a '..' segment or a leading '/'
are never loadable, and every target is checked to lie under ``root``.
"""

from __future__ import annotations

import io
import posixpath
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.operators.joins import broadcast_if_small
from skyroutes.session import resolved_path, ship_package
from skyroutes.sources.objects import _filesystem


def _marker(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.source"


def _extractor(root: str):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            out_paths, out_ids, out_sizes = [], [], []
            for drop_id, payload, items in zip(pdf["drop_id"], pdf["payload"], pdf["items"]):
                with zipfile.ZipFile(io.BytesIO(payload)) as archive:
                    for item in items:
                        member, year, path = item["member_name"], item["Year"], item["path"]
                        target = posixpath.normpath(f"{base}/{year}/{member}")
                        if not target.startswith(base + "/"):
                            continue
                        marker = _marker(target)
                        info = fs.get_file_info([target, marker])
                        done = False
                        if info[0].type.name == "File" and info[1].type.name == "File":
                            with fs.open_input_stream(marker) as f:
                                done = f.read().decode() == str(drop_id)
                        if not done:
                            fs.create_dir(posixpath.dirname(target), recursive=True)
                            temp = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.tmp"
                            with archive.open(member) as src, fs.open_output_stream(temp) as dst:
                                while chunk := src.read(1 << 20):
                                    dst.write(chunk)
                            fs.move(temp, target)
                            with fs.open_output_stream(marker) as f:
                                f.write(str(drop_id).encode())
                        out_paths.append(path)
                        out_ids.append(int(drop_id))
                        out_sizes.append(fs.get_file_info(target).size)
            yield pd.DataFrame({"path": out_paths, "drop_id": out_ids, "n_bytes": out_sizes})

    return extract


def extract_members(deliveries: DataFrame, usable: DataFrame, members: DataFrame, root: str) -> DataFrame:
    """Write winning members under ``root`` and return (path, drop_id, n_bytes) per written file.

    ``usable`` has (drop_id, Year, fetched_at) of usable deliveries; ``members``
    has (drop_id, member_name, loadable) of their members.
    """
    ship_package(deliveries.sparkSession)
    root = root.rstrip("/")
    candidates = members.where("loadable").join(usable.select("drop_id", "Year", "fetched_at"), "drop_id")
    candidates = candidates.withColumn(
        "path", F.concat(F.lit(root + "/"), F.col("Year").cast("string"), F.lit("/"), F.col("member_name"))
    )
    winners = candidates.groupBy("path").agg(
        F.max_by(F.struct("drop_id", "member_name", "Year"), F.struct("fetched_at", "drop_id")).alias("w")
    ).select("path", "w.*")
    per_delivery = winners.groupBy("drop_id").agg(
        F.collect_list(F.struct("member_name", "Year", "path")).alias("items")
    )
    # One small row per delivery, so the archives are opened where they are stored.
    jobs = deliveries.select("drop_id", "payload").join(broadcast_if_small(per_delivery), "drop_id")
    return jobs.mapInPandas(_extractor(resolved_path(deliveries.sparkSession, root)), "path string, drop_id bigint, n_bytes bigint")
