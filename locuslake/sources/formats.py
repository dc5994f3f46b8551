"""Format definitions for each kind of source file. Types are declared, never inferred."""

from dataclasses import dataclass
from typing import NamedTuple

from locuslake.schema import ASSAY, PROTEIN, TRAIT

ANNOTATION = "annotation"


class Field(NamedTuple):
    header: str
    name: str
    type: str


@dataclass(frozen=True)
class FileFormat:
    """The format of a gzipped text file with a header line, or a tar `archive` of such files.

    All `fields` are required; extra columns and any column order are allowed. A line with more
    fields than the header is truncated if `ragged` is set, and otherwise invalidates the file.
    """

    kind: str
    fields: tuple[Field, ...]
    separator: str = "\t"
    archive: bool = False
    ragged: bool = False

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]


# Mappings from each publisher's header names to target columns.
TRAIT_FILE = FileFormat(
    TRAIT,
    (
        Field("#chrom", "chrom", "int"),
        Field("pos", "pos", "bigint"),
        Field("ref", "ref_allele", "string"),
        Field("alt", "alt_allele", "string"),
        Field("rsids", "rsids", "string"),
        Field("pval", "pval", "double"),
        Field("mlogp", "mlogp", "double"),
        Field("beta", "beta", "double"),
        Field("sebeta", "sebeta", "double"),
        Field("af_alt", "af_alt", "double"),
    ),
)
PROTEIN_FILE = FileFormat(
    PROTEIN,
    (
        Field("Chrom", "chrom", "string"),
        Field("Pos", "pos", "bigint"),
        Field("Name", "variant_name", "string"),
        Field("rsids", "rsids", "string"),
        Field("effectAllele", "effect_allele", "string"),
        Field("otherAllele", "other_allele", "string"),
        Field("Beta", "beta", "double"),
        Field("Pval", "pval", "double"),
        Field("minus_log10_pval", "minus_log10_pval", "double"),
        Field("SE", "se", "double"),
    ),
)
ASSAY_FILE = FileFormat(
    ASSAY,
    (
        Field("CHROM", "chrom", "int"),
        Field("ID", "variant_id", "string"),
        Field("ALLELE0", "allele0", "string"),
        Field("ALLELE1", "allele1", "string"),
        Field("A1FREQ", "a1freq", "double"),
        Field("BETA", "beta", "double"),
        Field("SE", "se", "double"),
        Field("LOG10P", "log10p", "double"),
    ),
    separator=" ",
    archive=True,
)
ANNOTATION_FILE = FileFormat(
    ANNOTATION,
    (
        Field("Name", "variant_name", "string"),
        Field("effectAlleleFreq", "effect_allele_freq", "double"),
    ),
    ragged=True,
)

FORMATS = {
    fmt.kind: fmt for fmt in (TRAIT_FILE, PROTEIN_FILE, ASSAY_FILE, ANNOTATION_FILE)
}
