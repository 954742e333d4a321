"""Download period archives over HTTP(S) (or any URL scheme urllib opens) to shared storage.

Spark spreads the manifest rows over tasks, so archives download in parallel.
Each archive is streamed to a temporary name and renamed into place only after
a complete HTTP 200 response, so a failed or partial download never looks like
an archive.  An archive already present at its target path is not fetched
again.  Every manifest row yields one status row.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.schemas import ARCHIVE_NAME_FORMAT
from skyroutes.session import resolved_path, ship_package
from skyroutes.sources.objects import _filesystem

FETCH_SCHEMA = (
    "year bigint, quarter bigint, archive_name string, url string, path string, "
    "http_status int, status string, n_bytes bigint"
)
CHUNK_BYTES = 1 << 20


def archive_manifest(periods: DataFrame, base_url: str) -> DataFrame:
    """(year, quarter, archive_name, url) for each requested (Year, Quarter)."""
    name = F.format_string(ARCHIVE_NAME_FORMAT, F.col("Year"), F.col("Quarter"))
    return periods.select(
        F.col("Year").alias("year"),
        F.col("Quarter").alias("quarter"),
        name.alias("archive_name"),
        F.concat(F.lit(base_url.rstrip("/") + "/"), name).alias("url"),
    )


def _is_whole_zip(fs, path: str) -> bool:
    """Whether every member can be unpacked and passes its checksum."""
    with fs.open_input_file(path) as written:
        try:
            with zipfile.ZipFile(written) as archive:
                return archive.testzip() is None
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError):
            return False


def _fetcher(root: str, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            rows = []
            for year, quarter, name, url in zip(pdf["year"], pdf["quarter"], pdf["archive_name"], pdf["url"]):
                folder = f"{base}/{int(year)}"
                path = f"{folder}/{name}"
                row = {"year": year, "quarter": quarter, "archive_name": name, "url": url, "path": path}
                present = fs.get_file_info(path)
                if present.type.name == "File":
                    rows.append({**row, "http_status": None, "status": "present", "n_bytes": present.size})
                    continue
                fs.create_dir(folder, recursive=True)
                temp = f"{folder}/.{uuid.uuid4().hex}.part"
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as response:
                        code = getattr(response, "status", None) or 200
                        if code != 200:
                            rows.append({**row, "http_status": code, "status": "http_error", "n_bytes": None})
                            continue
                        size = 0
                        with fs.open_output_stream(temp) as out:
                            while chunk := response.read(CHUNK_BYTES):
                                out.write(chunk)
                                size += len(chunk)
                        declared = response.headers.get("Content-Length")
                    if declared is not None and int(declared) != size:
                        status = "incomplete"
                    else:
                        status = "fetched" if _is_whole_zip(fs, temp) else "not_zip"
                    if status == "fetched":
                        fs.move(temp, path)
                    rows.append({**row, "http_status": code, "status": status, "n_bytes": size})
                except urllib.error.HTTPError as err:
                    rows.append({**row, "http_status": err.code, "status": "http_error", "n_bytes": None})
                except http.client.HTTPException:
                    rows.append({**row, "http_status": None, "status": "incomplete", "n_bytes": None})
                except (urllib.error.URLError, OSError, TimeoutError):
                    rows.append({**row, "http_status": None, "status": "no_response", "n_bytes": None})
                finally:
                    if fs.get_file_info(temp).type.name == "File":
                        fs.delete_file(temp)
            frame = pd.DataFrame(rows, columns=["year", "quarter", "archive_name", "url", "path", "http_status", "status", "n_bytes"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["n_bytes"] = frame["n_bytes"].astype("Int64")
            yield frame

    return fetch


def fetch_archives(manifest: DataFrame, root: str, timeout: float = 120.0) -> DataFrame:
    """Download each manifest URL to ``root/<year>/<archive_name>``; one status row per archive.

    Status: 'fetched', 'present' (already there, not fetched again),
    'http_error' (with the code), 'incomplete' (fewer bytes than declared),
    'not_zip' or 'no_response'; only 'fetched' leaves a file.  Archives are spread over
    the shuffle partitions by period, so downloads run in parallel tasks.
    """
    ship_package(manifest.sparkSession)
    spread = manifest.repartition(F.col("year"), F.col("quarter"))
    return spread.mapInPandas(_fetcher(resolved_path(manifest.sparkSession, root.rstrip("/")), timeout), FETCH_SCHEMA)
