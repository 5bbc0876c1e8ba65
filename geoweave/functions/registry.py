"""Builds the JTS-backed geometry functions and registers them in a session.

The functions are a small Java adapter (``java/geoweave/udf``) over the JTS
library that ships with Spark. The jar is compiled once per source version
with ``javac`` against Spark's own jars, added to the session with
``ADD JAR`` (which also ships it to every executor), and each function is
registered under a ``geo_*`` SQL name. Registration is idempotent.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_JAVA_ROOT = Path(__file__).resolve().parent / "java"
_BUILD_DIR = Path(__file__).resolve().parent / "_build"
_LOCK = threading.Lock()

BBOX_TYPE = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")]
)
POINT_LIST_TYPE = T.ArrayType(
    T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
)

SPLIT_TYPE = T.StructType([T.StructField(n, T.BinaryType()) for n in ("inside", "outside")])
ROW_GROUPS_TYPE = T.ArrayType(T.StructType([T.StructField("rows", T.LongType()), *BBOX_TYPE.fields]))

JUNCTIONS_TYPE = T.ArrayType(
    T.StructType([T.StructField(f"{side}_{n}", t) for side in "lr" for n, t in (("part", T.IntegerType()), ("at", T.DoubleType()))])
)
STRETCHES_TYPE = T.ArrayType(
    T.StructType([T.StructField("part", T.IntegerType()), T.StructField("begin", T.DoubleType()), T.StructField("end", T.DoubleType())])
)

# SQL name -> (Java class, return type). The Java classes live in GeoUdfs unless another one is named.
SCALAR_FUNCTIONS: dict[str, tuple[str, T.DataType]] = {
    "geo_from_wkt": ("FromWkt", T.BinaryType()),
    "geo_from_wkb": ("FromWkb", T.BinaryType()),
    "geo_check_wkt": ("CheckWkt", T.StringType()),
    "geo_check_wkb": ("CheckWkb", T.StringType()),
    "geo_bbox": ("Bbox", BBOX_TYPE),
    "geo_is_empty": ("IsEmpty", T.BooleanType()),
    "geo_usable": ("Usable", T.BooleanType()),
    "geo_area": ("Area", T.DoubleType()),
    "geo_length": ("Length", T.DoubleType()),
    "geo_perimeter": ("Perimeter", T.DoubleType()),
    "geo_num_polygons": ("NumPolygons", T.IntegerType()),
    "geo_as_wkt": ("AsWkt", T.StringType()),
    "geo_shared_type": ("SharedType", T.StringType()),
    "geo_intersects": ("Intersects", T.BooleanType()),
    "geo_overlap_area": ("OverlapArea", T.DoubleType()),
    "geo_intersection": ("Intersection", T.BinaryType()),
    "geo_clipped_length": ("ClippedLength", T.DoubleType()),
    "geo_distance": ("Distance", T.DoubleType()),
    "geo_within_distance": ("WithinDistance", T.BooleanType()),
    "geo_union_all": ("UnionAll", T.BinaryType()),
    "geo_shared_points": ("SharedPoints", POINT_LIST_TYPE),
    "geo_point": ("MakePoint", T.BinaryType()),
    "geo_clip_to_box": ("ClipToBox", T.BinaryType()),
    "geo_near_length": ("NearLength", T.DoubleType()),
    "geo_near_part": ("NearPart", T.BinaryType()),
    "geo_split_by": ("SplitBy", SPLIT_TYPE),
    "geo_polygons": ("Polygons", T.ArrayType(T.BinaryType())),
    "geo_same_points": ("SamePoints", T.BooleanType()),
    "geo_repair_wkt": ("RepairWkt", T.BinaryType()),
    "geo_repair_wkb": ("RepairWkb", T.BinaryType()),
    "geo_utm_to_albers": ("UtmToAlbers", T.BinaryType()),
    "geo_row_groups": ("RowGroups", ROW_GROUPS_TYPE),
    "geo_junctions": ("Routes$Junctions", JUNCTIONS_TYPE),
    "geo_stretches_inside": ("Routes$StretchesInside", STRETCHES_TYPE),
}
AGGREGATE_FUNCTIONS: dict[str, str] = {"geo_union_agg": "geoweave.udf.UnionAgg"}


def _sources() -> list[Path]:
    return sorted(_JAVA_ROOT.rglob("*.java"))


def _spark_jars() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars", "*")


def build_jar() -> Path:
    """Compiles the adapter if this source version has no jar yet; returns its path."""
    digest = hashlib.sha256()
    for src in _sources():
        digest.update(src.read_bytes())
    jar = _BUILD_DIR / f"geoweave-udf-{digest.hexdigest()[:16]}.jar"
    if jar.exists():
        return jar
    javac = shutil.which("javac")
    if javac is None:
        raise RuntimeError("javac is required to build the geometry functions")
    _BUILD_DIR.mkdir(parents=True, exist_ok=True)
    work = Path(tempfile.mkdtemp(prefix="geoweave-build-", dir=_BUILD_DIR))
    classes = work / "classes"
    classes.mkdir()
    subprocess.run(
        [javac, "-nowarn", "-d", str(classes), "-cp", _spark_jars(), *map(str, _sources())],
        check=True,
        capture_output=True,
    )
    staged = work / jar.name
    subprocess.run(["jar", "cf", str(staged), "-C", str(classes), "geoweave"], check=True)
    os.replace(staged, jar)
    shutil.rmtree(work, ignore_errors=True)
    return jar


def package_zip() -> Path:
    """Zips the Python package (once per content version) for shipping to executors."""
    import zipfile

    root = _JAVA_ROOT.parent.parent
    files = sorted(p for p in root.rglob("*.py") if "_build" not in p.parts)
    digest = hashlib.sha256()
    for f in files:
        digest.update(str(f.relative_to(root.parent)).encode())
        digest.update(f.read_bytes())
    target = _BUILD_DIR / f"geoweave-py-{digest.hexdigest()[:16]}.zip"
    if target.exists():
        return target
    _BUILD_DIR.mkdir(parents=True, exist_ok=True)
    fd, staged = tempfile.mkstemp(suffix=".zip", dir=_BUILD_DIR)
    os.close(fd)
    with zipfile.ZipFile(staged, "w") as zf:
        for f in files:
            zf.write(f, str(f.relative_to(root.parent)))
    os.replace(staged, target)
    return target


def register(spark: SparkSession) -> None:
    """Makes every ``geo_*`` function callable in this session (idempotent).

    Also ships this Python package to the executors, for the parts that run
    Python in tasks (the shapefile reader and writer).
    """
    with _LOCK:
        if spark.catalog.functionExists("geo_union_agg"):
            return
        spark.sparkContext.addPyFile(str(package_zip()))
        jar = build_jar()
        spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in SCALAR_FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, f"geoweave.udf.{cls if '$' in cls else 'GeoUdfs$' + cls}", rtype)
        loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
        for name, cls in AGGREGATE_FUNCTIONS.items():
            loader.loadClass(cls).getDeclaredConstructor(None).newInstance(None).register(spark._jsparkSession, name)
