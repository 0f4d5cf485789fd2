"""Landing files (yearly ZIP archives of CSV members, or bare CSVs) as rows.

ZIP and Windows-1252 decoding have no Spark reader, so two ``mapInPandas``
steps do it on the executors.  The first takes archives apart into members,
still compressed.  The members are dealt out to tasks, so a large archive is
read by several; there the second step decompresses each one as a stream and
emits one row per CSV record with its fields split quote-aware.  Everything after
that -- counting, padding, rejection, routing, drift, raw tables, ledger --
is plain DataFrame work.

Rows emitted by the reader (``PARSED_SCHEMA``):

* ``linha`` NULL: a file-level or ignored-member marker (``CORROMPIDO``,
  ``SEM_CSV``, ``IGNORADO``, and ``FALHA`` after an unexpected error);
* ``linha`` 0: the header record of a readable CSV member;
* ``linha`` >= 1: a data record, with its raw field count and the header's.

A readable member without any record gets one ``LIDO`` marker row.
"""

from __future__ import annotations

import codecs
import csv
import io
import struct
import sys
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets

# The reader runs in Python workers; shipping this module's functions by value
# means executors need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ = "LIDO"
IGNORED = "IGNORADO"
CORRUPT = "CORROMPIDO"
NO_CSV = "SEM_CSV"
FAILED = "FALHA"

PARSED_SCHEMA = (
    "arquivo_origem string, file_name string, membro string, status string, "
    "linha bigint, n_campos int, n_cabecalho int, campos array<string>"
)

MEMBER_SCHEMA = (
    "arquivo_origem string, file_name string, membro string, status string, "
    "packed binary, method int, size bigint, crc bigint"
)
MEMBER_COLUMNS = [c.split()[0] for c in MEMBER_SCHEMA.split(", ")]

# Records are handed to Arrow in chunks of this many rows to bound task memory.
CHUNK_ROWS = 20000


def landing_path(landing: DataFrame) -> Column:
    """The landing path ``<lote>/<file_name>`` of a delivery record."""
    return F.concat_ws("/", F.col("lote"), F.col("file_name"))


def file_year(name: Column) -> Column:
    """Four-digit year before '.zip' in an archive name; 0 for a bare CSV."""
    year = F.regexp_extract(name, r"_([0-9]{4})\.zip$", 1)
    return F.when(year == "", F.lit(0)).otherwise(year.cast("int"))


def file_dataset(name: Column) -> Column:
    """Feed of a landing file from its name prefix: ITR, FRE, CAD or DFP."""
    lower = F.lower(name)
    expr = None
    for feed, (prefix, _) in presets.FEEDS.items():
        cond = lower.startswith(prefix.split("_")[0] + "_")
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr


# What a damaged, encrypted or unsupported member can raise; it ends that member only.
MEMBER_ERRORS = (zipfile.BadZipFile, zlib.error, struct.error, csv.Error, OSError, ValueError, EOFError, RuntimeError)
# Fields have no limit but the largest that the parser can take.
FIELD_BYTES = 2**31 - 1


def _as_control(error: UnicodeDecodeError) -> tuple[str, int]:
    """A byte that Windows-1252 leaves undefined is the control character of the same number."""
    return error.object[error.start : error.end].decode("latin-1"), error.end


def _records(data):
    """Quote-aware ';' records of a Windows-1252 byte stream; blank lines are skipped."""
    csv.field_size_limit(FIELD_BYTES)
    codecs.register_error("as-control", _as_control)
    reader = csv.reader(io.TextIOWrapper(data, "cp1252", "as-control", newline=""), delimiter=";", quotechar='"')
    for rec in reader:
        if rec:
            yield rec


def _member_bytes(content: bytes, info: zipfile.ZipInfo) -> bytes:
    """A member as it lies in the archive, behind its local header."""
    signature, name, extra = struct.unpack_from("<4s22xHH", content, info.header_offset)
    if signature != b"PK\x03\x04" or info.flag_bits & 1:
        raise zipfile.BadZipFile("damaged or encrypted member")
    start = info.header_offset + 30 + name + extra
    return content[start : start + info.compress_size]


def _members(path: str, name: str, content: bytes):
    """One row for each member of a landing file and for what cannot be read, in ``MEMBER_COLUMNS`` order."""
    if not name.lower().endswith(".zip"):
        yield (path, name, name, READ, content, zipfile.ZIP_STORED, len(content), zlib.crc32(content))
        return
    try:
        listing = zipfile.ZipFile(io.BytesIO(content)).infolist()
    except MEMBER_ERRORS:
        yield (path, name, None, CORRUPT, None, 0, 0, 0)
        return
    if not any(m.filename.endswith(".csv") for m in listing):
        yield (path, name, None, NO_CSV, None, 0, 0, 0)
    for m in listing:
        if not m.filename.endswith(".csv"):
            yield (path, name, m.filename, IGNORED, None, 0, 0, 0)
            continue
        try:
            yield (path, name, m.filename, READ, _member_bytes(content, m), m.compress_type, m.file_size, m.CRC)
        except MEMBER_ERRORS:
            yield (path, name, m.filename, CORRUPT, None, 0, 0, 0)


def _member_rows(path, name, member, status, packed, method, size, crc, headers_only):
    """Rows of one member in ``PARSED_SCHEMA`` order; a damaged one is found before its first row is given."""
    if status != READ:
        yield (path, name, member, status, None, None, None, None)
        return

    def stream():
        info = zipfile.ZipInfo(member)
        info.compress_type, info.compress_size, info.file_size, info.CRC = int(method), len(packed), int(size), int(crc)
        return zipfile.ZipExtFile(io.BytesIO(packed), "r", info)

    width = None
    try:
        whole = stream()
        while whole.read(1 << 20):
            pass
        for i, rec in enumerate(_records(stream())):
            if width is None:
                width = len(rec)
            yield (path, name, member, READ, i, len(rec), width, [v if v != "" else None for v in rec])
            if headers_only:
                break
    except MEMBER_ERRORS:
        yield (path, name, member, CORRUPT, None, None, None, None)
        return
    if width is None:
        yield (path, name, member, READ, None, None, None, None)


def _list_batches(batches):
    """The members of each batch's files, one member at a time; an error that no rule foresees ends its file only and is reported."""
    for pdf in batches:
        for path, name, content in zip(pdf["arquivo_origem"], pdf["file_name"], pdf["content"]):
            try:
                for row in _members(path, name, bytes(content)):
                    yield pd.DataFrame([row], columns=MEMBER_COLUMNS)
            except Exception:
                yield pd.DataFrame([(path, name, None, FAILED, None, 0, 0, 0)], columns=MEMBER_COLUMNS)


def _guarded_rows(member, headers_only: bool):
    """The rows of one member; an error that no rule foresees ends this member only and is reported."""
    try:
        yield from _member_rows(*member, headers_only)
    except Exception:
        yield (member[0], member[1], None, FAILED, None, None, None, None)


def _parse_batches(headers_only: bool):
    cols = ["arquivo_origem", "file_name", "membro", "status", "linha", "n_campos", "n_cabecalho", "campos"]

    def parse(batches):
        for pdf in batches:
            buf = []
            for member in pdf.itertuples(index=False, name=None):
                for row in _guarded_rows(member, headers_only):
                    buf.append(row)
                    if len(buf) >= CHUNK_ROWS:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
            if buf:
                yield pd.DataFrame(buf, columns=cols)

    return parse


def parse_landing(files: DataFrame, headers_only: bool = False) -> DataFrame:
    """Unpack landing files into marker, header and record rows.

    ``files`` needs ``arquivo_origem``, ``file_name`` and ``content``.  Members
    are spread over tasks, so the work runs in parallel even for one archive.
    """
    members = files.select("arquivo_origem", "file_name", "content").mapInPandas(_list_batches, MEMBER_SCHEMA)
    return members.repartition("arquivo_origem", "membro").mapInPandas(_parse_batches(headers_only), PARSED_SCHEMA)


def member_target(member: Column, year: Column, prefix: Column) -> Column:
    """Raw table of a member: lower-cased, minus '.csv' and '_<year>', prefixed if absent."""
    name = F.replace(F.lower(member), F.lit(".csv"), F.lit(""))
    name = F.when(year > 0, F.replace(name, F.concat(F.lit("_"), year.cast("string")), F.lit(""))).otherwise(name)
    return F.when(name.startswith(prefix), name).otherwise(F.concat(prefix, F.lit("_"), name))


def feed_prefix(dataset: Column) -> Column:
    """What the raw tables of a feed begin with (``itr_cia_aberta`` for ITR)."""
    expr = None
    for feed, (prefix, _) in presets.FEEDS.items():
        cond = dataset == feed
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    return expr
