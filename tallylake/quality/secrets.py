"""Scan text files for hard-coded secrets and risky calls. Results contain match counts, never the matched text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.functions.sql import explode_structs, literal, named_struct
from tallylake.storage import materialize

# Each keyword maps to the minimum length at which a quoted value assigned to it counts as a secret. Risky calls are
# those that can execute arbitrary code.
SECRET_KEYWORDS = {"password": 8, "api_key": 16, "secret": 16, "token": 20}
RISKY_CALLS = ("eval(", "exec(", "os.system(")

# Files containing this marker are excluded from the scan.
SUPPRESSION_MARKER = "# noqa"
MAX_ALLOWED_FINDINGS = 3


def scan_files(files: DataFrame) -> DataFrame:
    """Return one row per file and finding, with its match count and the overall scan status."""
    patterns = {
        keyword: rf"""(?i){keyword}\s*+=\s*+["'][^"']{{{min_length},}}+["']"""
        for keyword, min_length in SECRET_KEYWORDS.items()
    } | {call: rf"\Q{call}\E" for call in RISKY_CALLS}
    match_counts = explode_structs(
        named_struct(
            finding=literal(finding),
            matches=f"BIGINT(regexp_count(content, {literal(pattern)}))",
        )
        for finding, pattern in patterns.items()
    )
    files_to_scan = files.where(f"NOT contains(content, {literal(SUPPRESSION_MARKER)})")
    findings = materialize(
        files_to_scan.selectExpr("path", match_counts).where("matches > 0")
    )
    return findings.withColumn(
        "scan_status",
        lit("FAILED" if findings.count() > MAX_ALLOWED_FINDINGS else "WARNING"),
    )
