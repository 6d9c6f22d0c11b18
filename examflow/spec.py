"""Column specification of the exam layers, plus the report labels and bands.

Everything that describes the data lives here as plain values: the 40 kept
candidate columns with their Silver types and the typing rule each policy
applies, the missing-value tokens of the Bronze load, and the labels used by
the reports.  The operators and jobs read these values; none of them hard-code
column names of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Lenient rules (the forgiving typing path).
NUMBER = "number"  # read as a number, truncate toward zero
SCORE = "score"  # read as a number, round to 2 places
TEXT = "text"  # keep the first `size` characters
FIRST_CHAR = "first_char"  # type the first character only

# Strict rules (the failing typing path).
STRICT_INT = "strict_int"
STRICT_DECIMAL = "strict_decimal"
STRICT_CHAR = "strict_char"  # first `size` characters, trailing spaces removed
STRICT_TEXT = "strict_text"  # blank to NULL, otherwise kept whole
STRICT_FLAG = "strict_flag"  # '1' true, '0' false, anything else NULL

SCORE_TYPE = T.DecimalType(6, 2)
PERCENT_TYPE = T.DecimalType(5, 2)


@dataclass(frozen=True)
class Column:
    """One kept candidate column."""

    name: str
    dtype: T.DataType
    lenient: str
    strict: str
    size: int | None = None

    @property
    def header(self) -> str:
        """Name of the column in the delivered files."""
        return self.name.upper()


_S, _I, _L, _B, _STR = T.ShortType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.StringType()

# The 40 kept columns, in Bronze and Silver order.
COLUMNS: tuple[Column, ...] = (
    Column("nu_inscricao", _L, NUMBER, STRICT_INT),
    Column("nu_ano", _S, NUMBER, STRICT_INT),
    Column("tp_faixa_etaria", _S, NUMBER, STRICT_INT),
    Column("tp_sexo", _STR, TEXT, STRICT_CHAR, 1),
    Column("tp_estado_civil", _S, FIRST_CHAR, STRICT_INT),
    Column("tp_cor_raca", _S, FIRST_CHAR, STRICT_INT),
    Column("tp_nacionalidade", _S, FIRST_CHAR, STRICT_INT),
    Column("tp_st_conclusao", _S, FIRST_CHAR, STRICT_INT),
    Column("tp_ano_concluiu", _S, FIRST_CHAR, STRICT_INT),
    Column("tp_escola", _S, FIRST_CHAR, STRICT_INT),
    Column("tp_ensino", _S, FIRST_CHAR, STRICT_INT),
    Column("in_treineiro", _B, FIRST_CHAR, STRICT_FLAG),
    Column("co_municipio_esc", _I, NUMBER, STRICT_INT),
    Column("no_municipio_esc", _STR, TEXT, STRICT_TEXT, 100),
    Column("co_uf_esc", _S, NUMBER, STRICT_INT),
    Column("sg_uf_esc", _STR, TEXT, STRICT_CHAR, 2),
    Column("tp_dependencia_adm_esc", _S, NUMBER, STRICT_INT),
    Column("tp_localizacao_esc", _S, NUMBER, STRICT_INT),
    Column("tp_sit_func_esc", _S, NUMBER, STRICT_INT),
    Column("co_municipio_prova", _I, NUMBER, STRICT_INT),
    Column("no_municipio_prova", _STR, TEXT, STRICT_TEXT, 100),
    Column("co_uf_prova", _S, NUMBER, STRICT_INT),
    Column("sg_uf_prova", _STR, TEXT, STRICT_CHAR, 2),
    Column("nu_nota_cn", SCORE_TYPE, SCORE, STRICT_DECIMAL),
    Column("nu_nota_ch", SCORE_TYPE, SCORE, STRICT_DECIMAL),
    Column("nu_nota_lc", SCORE_TYPE, SCORE, STRICT_DECIMAL),
    Column("nu_nota_mt", SCORE_TYPE, SCORE, STRICT_DECIMAL),
    Column("nu_nota_redacao", SCORE_TYPE, SCORE, STRICT_DECIMAL),
    Column("tp_presenca_cn", _S, NUMBER, STRICT_INT),
    Column("tp_presenca_ch", _S, NUMBER, STRICT_INT),
    Column("tp_presenca_lc", _S, NUMBER, STRICT_INT),
    Column("tp_presenca_mt", _S, NUMBER, STRICT_INT),
    Column("tp_lingua", _S, NUMBER, STRICT_INT),
    Column("tp_status_redacao", _S, NUMBER, STRICT_INT),
    Column("q001", _STR, TEXT, STRICT_CHAR, 1),
    Column("q002", _STR, TEXT, STRICT_CHAR, 1),
    Column("q003", _STR, TEXT, STRICT_CHAR, 1),
    Column("q004", _STR, TEXT, STRICT_CHAR, 1),
    Column("q005", _STR, TEXT, STRICT_CHAR, 1),
    Column("q006", _STR, TEXT, STRICT_CHAR, 1),
)

COLUMN_NAMES: tuple[str, ...] = tuple(c.name for c in COLUMNS)
HEADER_NAMES: tuple[str, ...] = tuple(c.header for c in COLUMNS)
BY_NAME: dict[str, Column] = {c.name: c for c in COLUMNS}

# The five scores, in the order the composite score adds them.
SCORE_COLUMNS: tuple[str, ...] = ("nu_nota_mt", "nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_redacao")

# Values the Bronze load stores as NULL: the default missing-value tokens of
# the pandas CSV reader, matched exactly (untrimmed, case-sensitive).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Cleaned values the lenient typing treats as missing.
LENIENT_NULL_WORDS: tuple[str, ...] = ("", "nan", "NaN", "None")

# Characters the lenient typing strips from both ends of a value: the
# characters Python's str.strip() removes (Unicode whitespace plus the
# information separators U+001C..U+001F).
LENIENT_STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# First characters the lenient path reads as a boolean trainee flag.
FLAG_TRUE_CHARS = ("1", "t", "T", "y", "Y")
FLAG_FALSE_CHARS = ("0", "f", "F", "n", "N")

# Whitespace the strict integer and decimal casts tolerate around a number.
STRICT_NUMBER_SPACE = " \t\n\r\x0b\x0c"

# Value ranges of the integer Silver types.
INT_RANGES: dict[str, tuple[int, int]] = {
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

# Age-band labels by code; other codes get AGE_DEFAULT.
AGE_LABELS: dict[int, str] = {
    1: "Menor de 17 anos",
    **{code: f"{code + 15} anos" for code in range(2, 10)},
    10: "25 anos ou mais",
    **{code: f"Entre {5 * code - 29} e {5 * code - 25} anos" for code in range(11, 20)},
    20: "Maior de 70 anos",
}
AGE_DEFAULT = "Desconhecida"

# School-type labels by code; other codes get SCHOOL_DEFAULT.
SCHOOL_LABELS: dict[int, str] = {1: "Não respondeu", 2: "Pública", 3: "Privada"}
SCHOOL_DEFAULT = "Desconhecido"

# Essay score bands: (upper bound, label), first match wins after the NULL and
# zero bands; scores of 1000 and above fall in the last band.
ESSAY_NULL_BAND = "0 - Ausente/Nulo"
ESSAY_ZERO_BAND = "1 - Nota zero"
ESSAY_BANDS: tuple[tuple[int, str], ...] = (
    (200, "2 - Até 200"),
    (400, "3 - 200 a 399"),
    (600, "4 - 400 a 599"),
    (800, "5 - 600 a 799"),
    (1000, "6 - 800 a 999"),
)
ESSAY_TOP_BAND = "7 - Nota 1000"

# Mathematics score a candidate must exceed to count in the share above it.
TOP_SCORE_THRESHOLD = 700

# Rows per commit of a row-by-row loader; one unstorable row loses its whole
# chunk there, which the chunk accounting reproduces.
LOADER_CHUNK_ROWS = 10_000


def _fields(names, dtype_of) -> list[T.StructField]:
    return [T.StructField(n, dtype_of(n), True) for n in names]


BRONZE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + _fields(COLUMN_NAMES, lambda n: T.StringType())
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

SILVER_LENIENT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + _fields(COLUMN_NAMES, lambda n: BY_NAME[n].dtype)
    + [T.StructField("bronze_id", T.LongType(), True), T.StructField("transformed_at", T.TimestampType(), True)]
)

# One row for each value that keeps its row out of lenient Silver.
REJECTS_SCHEMA = T.StructType([T.StructField("bronze_id", T.LongType(), True)] + _fields(("column_name", "raw_value", "reason"), lambda n: T.StringType()))

SILVER_STRICT_SCHEMA = T.StructType(
    [T.StructField("bronze_id", T.LongType(), True)]
    + _fields(COLUMN_NAMES, lambda n: BY_NAME[n].dtype)
    + [
        T.StructField("ingested_at", T.TimestampNTZType(), True),
        T.StructField("transformed_at", T.TimestampType(), True),
    ]
)


def type_name(dtype: T.DataType) -> str:
    """SQL name of a Silver column type."""
    return dtype.simpleString()
