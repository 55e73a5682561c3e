"""Landing raw logs and lookups in the raw zone as CSV.

Raw files are the lake's evidence and are never rewritten: landing appends new,
uniquely named files and leaves every existing file in place.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame

from logvault.functions import landing_parts, source_team
from logvault.model import LOG_COLUMNS, LakeLayout
from logvault.operators.files import NO_VALUE
from logvault.session import unsorted_writes

# CSV dialect used for writing: RFC 4180 quoting, header line, no trimming, NULL as
# an empty field, an empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def land_raw_logs(logs: DataFrame, base_path: str, path_column: str = "source_file") -> list[str]:
    """Append raw rows as CSV under ``raw/<team>/application_logs/year=/month=/day=``.

    Team and landing day come from each row's original file path. The rows are read once and
    written to a folder beside the teams', from where finished files move into place.
    A row whose path names no team or day fails the landing before any file moves. Returns the teams landed.
    """
    layout = LakeLayout(base_path)
    sc = logs.sparkSession.sparkContext
    year, month, day = landing_parts(path_column)
    arriving = f"{layout.raw}/_arriving-{uuid.uuid4().hex}"
    rows = (logs.select(*LOG_COLUMNS, source_team(path_column).alias("team"), year.alias("year"), month.alias("month"), day.alias("day"))
            .hint("rebalance", "team", "year", "month", "day"))
    with unsorted_writes(logs.sparkSession, 200):
        rows.write.options(**CSV_WRITE_OPTIONS).partitionBy("team", "year", "month", "day").csv(arriving)
    new_path = sc._jvm.org.apache.hadoop.fs.Path
    root = new_path(arriving)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    files, listing = [], fs.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        if path.getName().startswith("part-"):
            files.append((path, path.toString().split("/")[-5:-1]))
    homeless = [folders for _, folders in files if any(f.endswith("=" + NO_VALUE) for f in folders)]
    if homeless:
        fs.delete(root, True)
        raise ValueError(f"rows whose {path_column} names no team or landing day: {homeless[:5]}")
    teams = set()
    for path, (team, *days) in files:
        team = unquote(team.removeprefix("team="))
        folder = new_path("/".join([layout.raw_team_logs(team), *days]))
        fs.mkdirs(folder)
        if not fs.rename(path, new_path(folder, path.getName())):
            raise OSError(f"could not move {path} to {folder}")
        teams.add(team)
    fs.delete(root, True)
    return sorted(teams)


def land_lookup(lookup: DataFrame, path: str) -> None:
    """Write a lookup table as one CSV file with a header, replacing an earlier copy."""
    lookup.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
