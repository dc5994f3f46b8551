"""Generate small, low-cardinality tables that cover nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed payloads.
"""

import gzip
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from locuslake.schema import STANDARD_TYPES
from locuslake.sources.formats import (
    ANNOTATION_FILE,
    ASSAY_FILE,
    FORMATS,
    PROTEIN_FILE,
    TRAIT_FILE,
)
from tests.files import gzip_text, make_tar, write_parquet

START = datetime(2024, 3, 1, tzinfo=UTC)
STUDIES = {
    "trait": ["t1", "t.parquet.2", "a chr7+5%", "0042"],
    "protein": ["p1", "0042", "P=[é]", "p4"],
    "assay": ["a1", "a2.parquet", "a3"],
}
TRAIT_URLS = [
    "h://x/t1.gz",
    "h://x/t.gz.2.gz",
    "h://x/a chr7+5%.gz",
    "0042.gz",
    "h://y/t1.gz",
]
ARCHIVES = ["e0", "e1", "e3", "ent700019"]
POSITIONS = [
    -5,
    0,
    7,
    999_999,
    1_000_000,
    1_250_000,
    1_250_001,
    1_750_001,
    2_250_002,
    9_100_000,
]
IDENTIFIERS = [
    "rs1",
    "rs2",
    "rs10",
    "rs1,rs3",
    "rs3, rs4 ,rs3",
    "rs4,,rs05",
    "rsX",
    "RS7",
    "NA",
]
VARIANT_NAMES = ["v1", "v2", "v3", "v4", "v5", "."]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]


class _DataGenerator(random.Random):
    def of(self, common_values: list, edge_cases: list | tuple = ()):
        return self.choice(
            [None, *edge_cases] if self.random() < 0.1 else common_values
        )

    def values(self) -> dict:
        return {
            "snp": self.of(IDENTIFIERS, [" rs1", "rs9\u2028"]),
            "chr": self.of([1, 1, 2, 12, 23], [24]),
            "pos": self.of(POSITIONS),
            "effect_allele": self.of(["A", "C"], ["a", "*", "ACGT", "Å"]),
            "other_allele": self.of(["A", "C", "G", "T"], ["AN"]),
            "eaf": self.of(
                [0.0, 0.005, 0.05, 0.25, 0.5, 0.95, 1.0], [-1.0, *NON_FINITE_VALUES]
            ),
            "beta": self.of(
                [0.0, -0.011, 0.013, 0.029, -0.31, 0.37, 0.83], NON_FINITE_VALUES
            ),
            "se": self.of([0.01, 0.017, 0.043], [0.0, -0.1, *NON_FINITE_VALUES]),
            "pval": self.of(
                [0.0, 1e-300, 0.01, 0.01, 0.3, 1.0], [1.5, *NON_FINITE_VALUES]
            ),
            "mlogp": self.of(
                [0.0, 1.0, 2.0, 7.3, 7.3, 9.0, 400.0], [-1.0, *NON_FINITE_VALUES]
            ),
            "label": self.of(["chr1", "chr02", "chrX", "b_chr12"], ["7"]),
            "name": self.of([*VARIANT_NAMES, "unknown"]),
        }

    def rows(self, count: int, columns: str) -> list[tuple]:
        records = (self.values() for _ in range(count))
        return [tuple(record[name] for name in columns.split()) for record in records]

    def lines(self, kind: str, count: int) -> list[tuple]:
        columns = {
            "trait": "chr pos other_allele effect_allele snp pval mlogp beta se eaf",
            "protein": "label pos name snp effect_allele other_allele beta pval mlogp se",
            "assay": "chr name other_allele effect_allele eaf beta se mlogp",
            "annotation": "name eaf",
        }
        return self.rows(count, columns[kind])


def _generate_lake_rows(rng: _DataGenerator) -> list[tuple]:
    rows = []
    for dataset, studies in STUDIES.items():
        for study_index, study in enumerate(studies):
            for values in rng.rows(150, " ".join(STANDARD_TYPES)):
                layouts = [
                    ["flat", "split"],
                    [rng.choice(["flat", "split"])],
                    ["split"],
                ]
                for layout in layouts[min(study_index, 2)]:
                    if study_index == 0 or layout == "flat" or values[1] != 2:
                        rows.append((study, dataset, layout, *values, rng.of([study])))
    single_row_studies = [
        ("empty", "assay", "split", *[None] * 11),
        ("one", "trait", "flat", *rows[0][3:]),
    ]
    return rows + rng.sample(rows[300:], 60) + single_row_studies


def _generate_objects(rng: _DataGenerator) -> list[tuple]:
    keys = [f"lake/protein/chr{n}/p1.parquet" for n in range(1, 24)]
    keys += [f"lake/trait/chr{n}/0042.parquet" for n in range(1, 24)]
    keys += [
        f"lake/assay/chr{n}/a2.parquet.parquet"
        for n in (*range(1, 23), 24, "07", 0, None)
    ]
    keys += [
        "lake/trait/",
        "lake/trait/a chr7+5%.parquet",
        "lake/trait/.parquet",
        "notes",
    ]
    keys += [
        "lake/trait/t1.parquet.tmp",
        "lake/other/x.parquet",
        "Lake/trait/t1.parquet",
    ]
    keys += ["lake/assay/old/chr1/a1.parquet", "lake/assay/chr1234567890/a1.parquet"]
    return [
        (key, rng.choice([0, 9]), START + timedelta(hours=rng.randrange(9)))
        for key in keys
    ]


def _generate_payload(rng: _DataGenerator, kind: str) -> bytes | None:
    def make_gzip_file() -> bytes:
        lines = rng.lines(kind, rng.choice([0, 3, 9]))
        if rng.random() < 0.9:
            lines = [
                ["NA" if value in NON_FINITE_VALUES else value for value in line]
                for line in lines
            ]
        return gzip_text(
            FORMATS[kind], lines, line_end=rng.choice(["\n", "\r\n", "\n\n"])
        )

    payload = (
        make_tar({"1.gz": make_gzip_file(), "d.gz": None, "2.gz": make_gzip_file()})
        if kind == "assay"
        else make_gzip_file()
    )
    return rng.of(
        [payload], [b"", payload[:30], b"<html>", gzip.compress(b"other\theader\n")]
    )


def _generate_downloads(rng: _DataGenerator) -> list[tuple]:
    rows = []
    for download_id in range(80):
        kind = rng.choice(list(FORMATS))
        name = f"{kind} {rng.randrange(5)}"
        fetched_at = START + timedelta(minutes=rng.choice([0, 59, 60, 61, 3000]))
        status = rng.of([200], [404, 503])
        rows.append(
            (
                download_id,
                f"h://x/{name}",
                kind,
                name,
                fetched_at,
                status,
                _generate_payload(rng, kind),
            )
        )
    return [*rows, (80, "h://x/other", "other", "other", START, 200, b"?")]


def _parse_column_types(columns: str) -> dict[str, str]:
    return {
        name: dtype or "string"
        for name, _, dtype in (c.partition(":") for c in columns.split())
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = _DataGenerator(seed)
    urls = [
        *TRAIT_URLS,
        None,
        "h://x/.gz",
        "h://x/t1.gz?v=1",
        "h://x/none.gz",
        "h://x/t1.gz",
    ]
    invalid_protein_row = ("u4", "chrY", 1, "v1", "NA", "A", "C", 0.1, 0.1, 1.0, 0.1)
    tables = {
        "lake_rows": (
            _parse_column_types("study dataset layout")
            | STANDARD_TYPES
            | _parse_column_types("file_name"),
            _generate_lake_rows(rng),
        ),
        "lake_objects": (
            _parse_column_types("object_key size_bytes:bigint modified_at:timestamp"),
            _generate_objects(rng),
        ),
        "trait_manifest": (
            _parse_column_types("line_no:bigint path_https"),
            zip(range(8, 99, 2), urls),
        ),
        "protein_manifest": (
            _parse_column_types("line_no:bigint urls filename gene"),
            [
                (10, "u5", "p1", "G2"),
                (2, "u1", "p1", "G1"),
                (3, "u2", "0042", "G1"),
                (4, "u3", "P=[é]", "unmapped"),
                (5, "u4", "p4", None),
                (6, None, 'with "quotes", too', "G2"),
                (7, "u1", None, "G2"),
                (8, "u3", "same source", "G3"),
            ],
        ),
        "assay_catalog": (
            _parse_column_types("entry_id entry_name parent_id gene"),
            [
                ("e0", "A1.tar", "folder_b", "G3"),
                ("e1", "A1.tar", "folder_a", "G1"),
                ("e2", "a1.tar", "folder_a", "G2"),
                ("e3", "A2.tar.tar", "folder_a", "G1"),
                ("e4", "notes.txt", "folder_a", None),
                ("e5", None, None, None),
                ("ent700019", "A3.tar", "folder_a", "G4"),
            ],
        ),
        "trait_rows": (
            _parse_column_types("src") | TRAIT_FILE.types,
            [(rng.choice(TRAIT_URLS), *line) for line in rng.lines("trait", 200) * 2],
        ),
        "protein_rows": (
            _parse_column_types("src") | PROTEIN_FILE.types,
            [(f"u{rng.randint(1, 5)}", *line) for line in rng.lines("protein", 300)]
            + [invalid_protein_row],
        ),
        "assay_rows": (
            _parse_column_types("src member_name") | ASSAY_FILE.types,
            [
                (rng.choice(ARCHIVES), rng.choice(["1.gz", "d/2.gz"]), *line)
                for line in rng.lines("assay", 300)
            ],
        ),
        "allele_annotation": (
            ANNOTATION_FILE.types,
            [
                ("v1", 0.1),
                ("v2", 0.2),
                ("v2", 0.2),
                ("v3", None),
                ("v4", math.nan),
                ("v4", None),
            ]
            + [("v4", math.nan), (".", 0.3), (".", 0.4), (None, 0.5), (None, 0.5)],
        ),
        "build_mapping": (
            _parse_column_types("variant_id rsid pos38:bigint"),
            [
                ("v1", "rs1", 1),
                ("v2", "rs2", 2),
                ("v2", "rs2", 2),
                ("v3", None, 3),
                (".", "rs6", 6),
            ]
            + [("v4", "1:4_A_C", None), ("v4", None, 4), (None, "rs7", 7)],
        ),
        "gene_regions": (
            _parse_column_types("gene chr:int start_pos:bigint end_pos:bigint"),
            [
                ("G1", 1, 500_007, 1_250_001),
                ("G2", 1, 1_000_000, 1_150_000),
                ("G0", 1, 2_250_001, 2_250_001),
                ("G3", 2, 1, 8_100_000),
                ("G4", 23, 1_350_001, 1_400_000),
                ("backwards", 23, 9_000_000, 2_000_000),
            ],
        ),
        "downloads": (
            _parse_column_types("download_id:bigint url file_kind file_name")
            | _parse_column_types(
                "fetched_at:timestamp http_status:int payload:binary"
            ),
            _generate_downloads(rng),
        ),
    }
    for name, (types, rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", types, rows)
    return str(folder)
