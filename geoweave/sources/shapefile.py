"""Shapefile reader and writer.

A shapefile is a set of files that share a stem: ``.shp`` (shapes), ``.shx`` (their index), ``.dbf``
(attributes) and often ``.prj`` (coordinate system) and ``.cpg`` (text encoding). Reading takes the
files as rows with a path and a binary content, from a folder (``read_shapefile``) or from any table that
holds delivered files. Spark reads the bytes, so every store that Spark reaches will do. Large files
are cut into runs of records, which are decoded in parallel.

Polygon rings follow the format's convention: clockwise rings are outer rings, and each
counter-clockwise one is a hole of the smallest outer ring around it, in whatever order they are
listed. Z and M values are dropped. Deleted records are skipped.

Writing (``write_shapefiles``) runs per partition: each task writes a ``part-<n>-<k>`` shapefile set for every
batch of rows, so nothing passes through the driver and no task holds a whole partition.
"""

from __future__ import annotations

import codecs
import datetime as dt
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL, POINT, POLYLINE, POLYGON, MULTIPOINT = 0, 1, 3, 5, 8
# Shape type codes of the format: plain, with Z and with M variants.
POINT_TYPES = (1, 11, 21)
LINE_TYPES = (3, 13, 23)
POLYGON_TYPES = (5, 15, 25)
MULTIPOINT_TYPES = (8, 18, 28)
SHAPE_TYPES = (NULL, *POINT_TYPES, *LINE_TYPES, *POLYGON_TYPES, *MULTIPOINT_TYPES)
RECORDS_PER_PARTITION = 20_000
EXTENSIONS = ("shp", "shx", "dbf", "prj", "cpg")
GEOMETRY = "geometry"
# The coordinate system's own code comes last in its definition.
EPSG_CODE = r'(?:AUTHORITY|ID)\s*\[\s*"EPSG"\s*,\s*"?(\d+)"?\s*\]\s*\]\s*$'

FIELDS_TYPE = "array<struct<name: string, kind: string, size: int, decimals: int>>"


def file_sets(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per shapefile among ``files``: ``path`` of its ``.shp`` and the contents ``shp, shx, dbf, prj, cpg``.

    Side files differ from the ``.shp`` in the extension only. Rows that repeat a path count once, and a
    file without content counts as missing. Where there is no row for the ``.shp``, there is no shapefile.
    """
    named = files.select(
        F.regexp_extract(path, r"^(.*)\.[^./]*$", 1).alias("stem"), F.regexp_extract(path, r"\.([^./]*)$", 1).alias("extension"),
        F.col(path).alias("path"), F.col(content).alias("content"),
    ).where(F.col("extension").isin(*EXTENSIONS))
    sets = named.groupBy("stem").agg(
        F.max(F.when(F.col("extension") == "shp", F.col("path"))).alias("path"),
        *(F.first(F.when(F.col("extension") == e, F.col("content")), ignorenulls=True).alias(e) for e in EXTENSIONS),
    )
    return sets.where("path is not null").drop("stem")


def _dbf_header(dbf: bytes) -> tuple[int, int, int, list[tuple[str, str, int, int]]] | None:
    """Number of records, lengths of header and record, and the fields; None if this is no such header."""
    if len(dbf) < 33 or dbf[0] & 7 != 3:
        return None
    count, header, record = struct.unpack_from("<IHH", dbf, 4)
    fields, at = [], 32
    while dbf[at : at + 1] not in (b"\r", b"") and at + 32 < header:
        name = dbf[at : at + 11].split(b"\0")[0].decode("latin-1")
        fields.append((name, chr(dbf[at + 11]), dbf[at + 16], dbf[at + 17]))
        at += 32
    return (count, header, record, fields) if dbf[at : at + 1] == b"\r" and record == 1 + sum(f[2] for f in fields) else None


def _deleted(dbf: bytes, header: int, record: int, count: int) -> np.ndarray:
    return np.frombuffer(dbf, dtype=np.uint8, count=count * record, offset=header).reshape(count, record)[:, 0] == ord("*")


def described(sets: DataFrame) -> DataFrame:
    """What each shapefile holds: ``path, problem, records, fields, srid``.

    ``problem`` is ``incomplete`` when the ``.shp``, ``.shx`` or ``.dbf`` is missing, ``unreadable`` when the
    ``.shp`` or ``.dbf`` has no valid header or is shorter than its header says, else NULL. ``srid`` is the
    EPSG code of the ``.prj``, NULL without one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("name", pa.string()), ("kind", pa.string()), ("size", pa.int32()), ("decimals", pa.int32())]))
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                shp, shx, dbf = (batch.column(c)[i].as_py() for c in ("shp", "shx", "dbf"))
                if shp is None or not shx or dbf is None:
                    found.append(("incomplete", None, None))
                    continue
                header = _dbf_header(dbf)
                whole = len(shp) >= 100 and struct.unpack_from(">i", shp)[0] == 9994 and struct.unpack_from("<i", shp, 32)[0] in SHAPE_TYPES
                if not whole or len(shp) < 2 * struct.unpack_from(">i", shp, 24)[0] or not header or len(dbf) < header[1] + header[0] * header[2]:
                    found.append(("unreadable", None, None))
                    continue
                count, start, record, fields = header
                names = ("name", "kind", "size", "decimals")
                found.append((None, count - int(_deleted(dbf, start, record, count).sum()), [dict(zip(names, f, strict=True)) for f in fields]))
            problem, records, fields = zip(*found, strict=True) if found else ((), (), ())
            columns = [batch.column("path"), pa.array(problem, pa.string()), pa.array(records, pa.int64()), pa.array(fields, kinds), batch.column("prj")]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "problem", "records", "fields", "prj"])

    files = sets.select("path", "shp", F.col("shx").isNotNull().alias("shx"), "dbf", F.col("prj").cast("string").alias("prj"))
    code = F.regexp_extract(F.coalesce("prj", F.lit("")), EPSG_CODE, 1)
    return files.mapInArrow(run, f"path string, problem string, records long, fields {FIELDS_TYPE}, prj string").select(
        "path", "problem", "records", "fields", F.when(code != "", code.cast("int")).alias("srid"),
    )


def column_names(fields) -> list[str]:
    """Attribute names as columns: names that differ in case only, or equal the geometry's, get a number."""
    taken = {GEOMETRY}
    out = []
    for name in (f[0] for f in fields):
        found, n = name, 1
        while found.lower() in taken:
            n += 1
            found = f"{name}_{n}"
        taken.add(found.lower())
        out.append(found)
    return out


def layer_schema(fields) -> T.StructType:
    """Columns of a shapefile with these fields: its attributes, then ``geometry``."""
    def kind(code: str, decimals: int) -> T.DataType:
        if code == "N" and not decimals:
            return T.LongType()
        return {"N": T.DoubleType(), "F": T.DoubleType(), "L": T.BooleanType(), "D": T.DateType()}.get(code, T.StringType())

    columns = [T.StructField(name, kind(f[1], f[3])) for name, f in zip(column_names(fields), fields, strict=True)]
    return T.StructType([*columns, T.StructField(GEOMETRY, T.BinaryType())])


def _encoding(cpg: bytes | None) -> str:
    """Python's name for the encoding a ``.cpg`` names; Latin-1 without one."""
    name = (cpg or b"").decode("latin-1").strip()
    for candidate in (name, "cp" + re.sub(r"\D", "", name)):
        try:
            return codecs.lookup("utf-8" if candidate == "cp65001" else candidate).name
        except LookupError:
            continue
    return "latin-1"


def _value(raw: bytes, kind: str, decimals: int, encoding: str):
    if kind not in "NFLD":
        return raw.decode(encoding, errors="replace").rstrip(" \0") or None
    text = raw.decode("latin-1").strip(" \0")
    if not text or set(text) <= {"*"} or text == "?":
        return None
    if kind == "L":
        return text.upper() in ("T", "Y")
    if kind == "D":
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8])) if text.strip("0") else None
    if decimals or kind == "F":
        return float(text)
    return int(text) if text.lstrip("+-").isdigit() else int(float(text))


def _area2(ring: np.ndarray) -> float:
    """Twice the signed area; negative for clockwise rings."""
    x, y = (ring - ring[0]).T
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _holds(shell: np.ndarray, ring: np.ndarray) -> bool:
    """Whether most of a ring's points lie inside another ring, as points on its edge can fall either way."""
    (xa, ya), (xb, yb) = shell[:-1].T, shell[1:].T
    x, y = ring[:, :1], ring[:, 1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        crossed = ((ya > y) != (yb > y)) & (x < (xb - xa) * (y - ya) / (yb - ya) + xa)
    return 2 * np.count_nonzero(crossed.sum(axis=1) % 2) > len(ring)


def _polygons(rings: list[np.ndarray]) -> list[list[int]]:
    """Numbers of the rings of each polygon, the outer one first."""
    if len(rings) == 1:
        return [[0]]
    areas = [_area2(ring) if len(ring) else 0.0 for ring in rings]
    polygons = {i: [i] for i, area in enumerate(areas) if area < 0}
    for i, area in enumerate(areas):
        if area >= 0:
            around = [j for j in polygons if areas[j] < 0 and -areas[j] >= area and _holds(rings[j], rings[i])]
            # A ring that nothing surrounds is an outer ring listed the wrong way round.
            polygons.setdefault(max(around, key=areas.__getitem__) if around else i, []).append(i)
    return [*polygons.values()]


def _wkb(content: bytes) -> bytes | None:
    """One record's shape as 2D little-endian WKB (None for a null shape)."""
    (kind,) = struct.unpack_from("<i", content)
    if kind == NULL:
        return None
    if kind in POINT_TYPES:
        return struct.pack("<BI", 1, 1) + content[4:20]
    if kind in MULTIPOINT_TYPES:
        (n,) = struct.unpack_from("<i", content, 36)
        return struct.pack("<BII", 1, 4, n) + b"".join(struct.pack("<BI", 1, 1) + content[40 + 16 * i : 56 + 16 * i] for i in range(n))
    if kind not in LINE_TYPES + POLYGON_TYPES:
        raise ValueError(f"unsupported shape type {kind}")
    nparts, npoints = struct.unpack_from("<ii", content, 36)
    starts = [*struct.unpack_from(f"<{nparts}i", content, 44), npoints]
    first = 44 + 4 * nparts
    # Points are stored as in WKB, so that whole parts can be copied.
    parts = [struct.pack("<I", b - a) + content[first + 16 * a : first + 16 * b] for a, b in zip(starts, starts[1:], strict=False)]
    if kind in LINE_TYPES:
        shapes, one, many = [struct.pack("<BI", 1, 2) + part for part in parts], 2, 5
    else:
        rings = [np.frombuffer(part, dtype="<f8", offset=4).reshape(-1, 2) for part in parts]
        shapes = [struct.pack("<BII", 1, 3, len(p)) + b"".join(parts[i] for i in p) for p in _polygons(rings)]
        one, many = 3, 6
    return shapes[0] if len(shapes) == 1 else struct.pack("<BII", 1, many, len(shapes)) + b"".join(shapes)


def _runs(shp: bytes, dbf: bytes, size: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Runs of at most ``size`` records: number of the run, its part of the ``.shp`` and of the ``.dbf``."""
    count, header, record, _ = _dbf_header(dbf)
    start = end = 100
    for first in range(0, count, size):
        last = min(first + size, count)
        for _ in range(first, last):
            if end + 8 <= len(shp):
                end += 8 + 2 * struct.unpack_from(">i", shp, end + 4)[0]
        yield first // size, shp[start:end], dbf[header + first * record : header + last * record]
        start = end


def records(sets: DataFrame, fields, keep: tuple[str, ...] = (), per_partition: int = RECORDS_PER_PARTITION) -> DataFrame:
    """Every record of readable shapefiles that share ``fields``: attributes, ``geometry``, and columns ``keep`` of ``sets``.

    A null shape, and a record that the ``.shp`` lacks, has a NULL ``geometry``.
    """
    fields = [tuple(f) for f in fields]
    schema = layer_schema(fields)
    kept = [sets.schema[name] for name in keep]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shp, dbf, cpg = (batch.column(c)[i].as_py() for c in ("shp", "dbf", "cpg"))
                for number, shapes, attributes in _runs(shp, dbf, per_partition):
                    columns = [pa.array([v]) for v in (number, shapes, attributes, _encoding(cpg))]
                    own = [batch.column(name).slice(i, 1) for name in keep]
                    yield pa.RecordBatch.from_arrays([*columns, *own], names=["run", "shp", "dbf", "encoding", *keep])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = {T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.DateType: pa.date32(), T.BinaryType: pa.binary()}
        types = [arrow.get(type(f.dataType), pa.string()) for f in schema.fields]
        width = 1 + sum(f[2] for f in fields)
        starts = np.cumsum([1, *(f[2] for f in fields)]).tolist()
        for batch in batches:
            for i in range(batch.num_rows):
                shp, dbf, encoding = (batch.column(c)[i].as_py() for c in ("shp", "dbf", "encoding"))
                rows, at = [], 0
                for first in range(0, len(dbf), width):
                    shape = None
                    if at + 8 <= len(shp):
                        size = 2 * struct.unpack_from(">i", shp, at + 4)[0]
                        shape = _wkb(shp[at + 8 : at + 8 + size])
                        at += 8 + size
                    if dbf[first] != ord("*"):
                        values = (_value(dbf[first + a : first + a + f[2]], f[1], f[3], encoding) for a, f in zip(starts, fields, strict=False))
                        rows.append((*values, shape))
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    own = [pa.array([batch.column(name)[i].as_py()] * len(rows), batch.column(name).type) for name in keep]
                    yield pa.RecordBatch.from_arrays([*columns, *own], names=[*schema.names, *keep])

    own = T.StructType(kept)
    runs = T.StructType.fromDDL("run long, shp binary, dbf binary, encoding string")
    # Spread by content: one large file may hold most of the records.
    pieces = sets.select("shp", "dbf", "cpg", *keep).mapInArrow(cut, T.StructType([*runs.fields, *kept]))
    return pieces.repartition(F.xxhash64("run", "dbf")).mapInArrow(decode, T.StructType([*schema.fields, *own.fields]))


def read_shapefile(spark: SparkSession, path: str, recordsPerPartition: int = RECORDS_PER_PARTITION) -> DataFrame:
    """Reads a ``.shp`` file, a glob of them or a folder: attributes and a 2D WKB ``geometry`` tagged with its SRID.

    All shapefiles under ``path`` have the same fields. Raises ``FileNotFoundError`` where there is none,
    and ``ValueError`` when one is incomplete or unreadable, or when coordinate systems differ.
    """
    from geoweave.functions import register

    register(spark)
    one = path.lower().endswith(".shp")
    reader = spark.read.format("binaryFile")
    if not one:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path[:-4] + ".*" if one else path)
    lower = F.regexp_extract("path", r"^(.*\.)[^./]*$", 1), F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    sets = file_sets(files.select(F.concat(*lower).alias("path"), "content"))
    found = described(sets).groupBy("problem", "fields", "srid").agg(F.min("path").alias("path")).collect()
    if not found:
        raise FileNotFoundError(f"no .shp file under {path}")
    if bad := [f"{r.path} is {r.problem}" for r in found if r.problem]:
        raise ValueError(f"some shapefiles can't be read: {', '.join(sorted(bad))}")
    if len(found) > 1:
        raise ValueError(f"the shapefiles under {path} differ in their fields or coordinate systems")
    srid = found[0].srid
    metadata = {"geometry": "wkb"} | ({} if srid is None else {"srid": srid})
    rows = records(sets, found[0].fields, per_partition=int(recordsPerPartition))
    return rows.withColumn(GEOMETRY, F.col(GEOMETRY).alias(GEOMETRY, metadata=metadata))


# --- writing -----------------------------------------------------------------


def _parse_wkb(b: bytes):
    """(shape kind, parts) from 2D or 3D WKB of points, lines and polygons."""
    pos = 0

    def geom():
        nonlocal pos
        order = "<" if b[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", b, pos + 1)
        pos += 5
        base, dims = code % 1000, 3 if (code // 1000) in (1, 2) else 2
        if code & 0x80000000:
            base, dims = code & 0xFFFF, 3
        if base == 1:
            xy = struct.unpack_from(order + f"{dims}d", b, pos)[:2]
            pos += 8 * dims
            return "point", [([xy], True)]
        if base in (2, 3):
            rings = 1 if base == 2 else struct.unpack_from(order + "I", b, pos)[0]
            if base == 3:
                pos += 4
            parts = []
            for _ in range(rings):
                (n,) = struct.unpack_from(order + "I", b, pos)
                pos += 4
                vals = struct.unpack_from(order + f"{n * dims}d", b, pos)
                pos += 8 * n * dims
                ring = [(vals[i * dims], vals[i * dims + 1]) for i in range(n)]
                parts.append((ring, base == 2 or not parts))
            return ("line" if base == 2 else "polygon"), parts
        (n,) = struct.unpack_from(order + "I", b, pos)
        pos += 4
        kinds, parts = set(), []
        for _ in range(n):
            k, p = geom()
            kinds.add(k)
            parts += p
        return (kinds.pop() if len(kinds) == 1 else "mixed"), parts

    return geom()


def _oriented(ring, clockwise: bool):
    return ring if (_area2(np.array(ring)) < 0) == clockwise else list(reversed(ring))


def _shp_record(kind: str, parts) -> tuple[int, bytes]:
    if kind == "none":
        return NULL, struct.pack("<i", NULL)
    pts = [p for part in parts for p in part]

    if kind == "point":
        return POINT, struct.pack("<idd", POINT, *pts[0])
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    code = POLYLINE if kind == "line" else POLYGON
    starts, n = [], 0
    for part in parts:
        starts.append(n)
        n += len(part)
    body = struct.pack("<i4dii", code, min(xs), min(ys), max(xs), max(ys), len(parts), len(pts))
    body += struct.pack(f"<{len(parts)}i", *starts) + b"".join(struct.pack("<dd", *p) for p in pts)
    return code, body


def _write_part(pdf_iter, folder: str, columns: list[tuple[str, str, int]], geometry: str):
    import pandas as pd

    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    for number, rows in enumerate(rows for rows in pdf_iter if len(rows)):
        base = os.path.join(folder, f"part-{part:05d}-{number:05d}")
        _write_set(rows, base, columns, geometry)
        yield pd.DataFrame({"file": [base + ".shp"], "records": [len(rows)]})


def _write_set(rows, base: str, columns: list[tuple[str, str, int]], geometry: str) -> None:
    """Writes one shapefile set, whose files are ``base`` with their extensions."""
    records, kinds = [], set()
    for wkb in rows[geometry]:
        if wkb is None:
            records.append(_shp_record("none", None))
            continue
        kind, tagged = _parse_wkb(bytes(wkb))
        if not any(ring for ring, _ in tagged):
            records.append(_shp_record("none", None))
            continue
        kind = "line" if kind == "mixed" else kind
        if kind == "polygon":
            parts = [_oriented(ring, clockwise=shell) for ring, shell in tagged]
        else:
            parts = [ring for ring, _ in tagged]
        kinds.add(kind)
        records.append(_shp_record(kind, parts))
    shape_type = {"point": POINT, "line": POLYLINE, "polygon": POLYGON}.get(next(iter(kinds), "line"), POLYLINE)
    with open(base + ".shp", "wb") as shp, open(base + ".shx", "wb") as shx:
        offset, index = 50, []
        for _, body in records:
            index.append((offset, len(body) // 2))
            offset += 4 + len(body) // 2
        header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, offset) + struct.pack("<2i4d4d", 1000, shape_type, 0, 0, 0, 0, 0, 0, 0, 0)
        shp.write(header)
        shx.write(struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + 4 * len(records)) + header[28:])
        for n, ((_, body), (off, words)) in enumerate(zip(records, index), start=1):
            shp.write(struct.pack(">ii", n, words) + body)
            shx.write(struct.pack(">ii", off, words))
    with open(base + ".cpg", "wb") as cpg:
        cpg.write(b"UTF-8")
    record_len = 1 + sum(size for _, _, size in columns)
    with open(base + ".dbf", "wb") as dbf:
        dbf.write(struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(rows), 32 + 32 * len(columns) + 1, record_len))
        for field, (_, kind, size) in zip(field_names([c[0] for c in columns]), columns):
            dbf.write(struct.pack("<11sc4xBB14x", field.encode(), kind.encode(), size, 6 if kind == "F" else 0))
        dbf.write(b"\x0D")
        for values in rows[[c[0] for c in columns]].itertuples(index=False):
            dbf.write(b" ")
            for (name, kind, size), v in zip(columns, values):
                if v is None or (isinstance(v, float) and v != v):
                    text = ""
                elif kind == "F":
                    text = repr(float(v))
                elif kind == "N":
                    text = str(int(v))
                else:
                    text = str(v)
                raw = text.encode("utf-8")
                if len(raw) > size:
                    raise ValueError(f"a value of {name} needs {len(raw)} bytes; its field holds {size}")
                dbf.write(raw.rjust(size) if kind in ("N", "F") else raw.ljust(size))
        dbf.write(b"\x1A")


def field_names(names: list[str]) -> list[str]:
    """Names of at most 10 bytes, all different; where cutting makes two alike, the later one ends in a number."""
    found: dict[str, str] = {}
    for name in names:
        short, n = name.encode()[:10].decode(errors="ignore"), 1
        while short.upper() in found:
            n += 1
            short = name.encode()[: 9 - len(str(n))].decode(errors="ignore") + f"_{n}"
        found[short.upper()] = short
    return list(found.values())


def longest_text(df) -> int:
    """Bytes of the longest value in the text columns of ``df``: a ``text_width`` to write it with (32, which dates need, to 254)."""
    widths = [F.max(F.octet_length(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    longest = df.agg(*widths).first() if widths else ()
    return min(254, max(32, *(n or 0 for n in longest), 0))


def write_shapefiles(df, folder: str, geometry: str = "geometry", text_width: int = 254):
    """Writes ``df`` as shapefile sets of one batch of rows each under ``folder``; returns the files written.

    Text columns become 'C' fields of ``text_width`` bytes, integers 'N' and
    doubles 'F'. A value that does not fit its field raises ``ValueError``. Field
    names are those of ``field_names``, as the format allows 10 bytes.
    """
    from geoweave.functions import register as register_functions

    register_functions(df.sparkSession)
    os.makedirs(folder, exist_ok=True)
    columns = []
    for field in df.schema.fields:
        if field.name == geometry:
            continue
        if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            columns.append((field.name, "N", 18))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            columns.append((field.name, "F", 24))
        else:
            columns.append((field.name, "C", text_width))
    cast = df.select(*[c[0] for c in columns], geometry)
    return cast.mapInPandas(lambda it: _write_part(it, folder, columns, geometry), "file string, records bigint")
