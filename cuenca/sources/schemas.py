"""Declared schemas of the five raw feeds, the province catalogue and the
landed CSV lines.

Each feed is a flat list of (column, Spark type).  Readers select these
columns by name and cast them, so a file with extra or reordered columns
still loads, and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampNTZType()

PRODUCCION = [
    ("anio", BIGINT), ("mes", BIGINT), ("indice_tiempo", STRING),
    ("provincia", STRING), ("produccion_petroleo_promedio_dia_m3", DOUBLE),
]

PRODUCCION_EMPRESA = [
    ("anio", BIGINT), ("mes", BIGINT), ("indice_tiempo", STRING),
    ("empresa", STRING), ("produccion_petroleo_promedio_dia_m3", DOUBLE),
]

BRENT = [("observation_date", DATE), ("DCOILBRENTEU", STRING)]

PRECIOS_SURTIDOR = [
    ("indice_tiempo", STRING), ("idempresa", BIGINT), ("cuit", STRING),
    ("empresa", STRING), ("direccion", STRING), ("localidad", STRING),
    ("provincia", STRING), ("region", STRING), ("idproducto", BIGINT),
    ("producto", STRING), ("idtipohorario", BIGINT), ("tipohorario", STRING),
    ("precio", DOUBLE), ("fecha_vigencia", TIMESTAMP), ("idempresabandera", BIGINT),
    ("empresabandera", STRING), ("latitud", DOUBLE), ("longitud", DOUBLE),
    ("geojson", STRING),
]

PRECIOS_HISTORICOS = [
    ("idempresa", BIGINT), ("empresa", STRING), ("empresabandera", STRING),
    ("direccion", STRING), ("localidad", STRING), ("provincia", STRING),
    ("idproducto", BIGINT), ("producto", STRING), ("idtipohorario", BIGINT),
    ("tipohorario", STRING), ("precio", DOUBLE), ("fecha_vigencia", TIMESTAMP),
    ("anio", BIGINT), ("mes", BIGINT), ("latitud", DOUBLE), ("longitud", DOUBLE),
]

PROVINCIAS = [("idprovincia", BIGINT), ("provincia", STRING), ("region", STRING)]

LINEAS_CSV = [
    ("feed", STRING), ("archivo", STRING), ("descargado", TIMESTAMP),
    ("nro_linea", BIGINT), ("linea", STRING),
]

RAW_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "produccion_petroleo": PRODUCCION,
    "produccion_petroleo_empresa": PRODUCCION_EMPRESA,
    "precio_brent": BRENT,
    "precios_surtidor": PRECIOS_SURTIDOR,
    "precios_historicos_raw": PRECIOS_HISTORICOS,
    "precios_historicos_actualizado": PRECIOS_HISTORICOS,
    "provincias": PROVINCIAS,
    "lineas_csv": LINEAS_CSV,
}

# Landed feed name -> raw table it publishes, and the columns it declares.
FEEDS: dict[str, tuple[str, list[tuple[str, T.DataType]]]] = {
    "precios_surtidor": ("precios_surtidor", PRECIOS_SURTIDOR),
    "precios_historicos": ("precios_historicos_raw", PRECIOS_HISTORICOS),
    "produccion": ("produccion_petroleo", PRODUCCION),
    "produccion_empresa": ("produccion_petroleo_empresa", PRODUCCION_EMPRESA),
    "precio_brent": ("precio_brent", BRENT),
}


def struct_type(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])
