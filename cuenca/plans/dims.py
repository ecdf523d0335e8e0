"""Dimensions derived from the price feeds, and province name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.functions.expressions import title_case
from cuenca.operators.joins import broadcast_if_small
from cuenca.operators.similar import close_texts
from cuenca.plans.staging import in_year_range

# Accented letters folded to their plain letter when matching province
# names (upper case only: names are upper-cased before folding).
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUNC"


def dim_tipo_horario(raw_prices: DataFrame) -> DataFrame:
    """Tariffs (day, night) of the current price board."""
    return raw_prices.select("idtipohorario", "tipohorario").distinct()


def dim_bandera(raw_prices: DataFrame) -> DataFrame:
    """Fuel brands by id and name (from the raw board: staging drops the id)."""
    return raw_prices.select("idempresabandera", "empresabandera").distinct()


def dim_tipo_combustible(raw_prices: DataFrame) -> DataFrame:
    """Fuel products by id and name."""
    return raw_prices.select("idproducto", "producto").distinct()


def fold_province(c: Column) -> Column:
    """Matching form of a province name: trimmed, upper case, accents
    removed, hyphens read as spaces, runs of spaces collapsed."""
    text = F.translate(F.upper(F.trim(c)), ACCENTED, PLAIN)
    text = F.regexp_replace(F.regexp_replace(text, r"\p{M}", ""), "-", " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


# Names that the feeds use for a jurisdiction whose catalogue name starts as given.
FEED_NAMES = {"CAPITAL FEDERAL": "CIUDAD AUTONOMA DE BUENOS AIRES", "TIERRA DEL FUEGO": "TIERRA DEL FUEGO"}


def jurisdiction_names(catalogue: DataFrame) -> DataFrame:
    """Every folded name of the catalogue's few dozen jurisdictions, with id and catalogue name."""
    own = catalogue.select(fold_province(F.col("provincia")).alias("_fold"), "idprovincia", "provincia")
    known = own
    for name, start in FEED_NAMES.items():
        known = known.union(own.where(F.col("_fold").startswith(start)).withColumn("_fold", F.lit(name)))
    return (known.groupBy("_fold").agg(F.min(F.struct("idprovincia", "provincia")).alias("p"))
            .select("_fold", "p.idprovincia", "p.provincia"))


def normalize_province(spellings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Map each distinct raw province spelling onto the catalogue.

    ``spellings`` holds one ``provincia`` column, one row per raw row of the
    feeds.  Rows are counted per spelling first (a grouped aggregate that
    combines map-side), and only the distinct spellings are folded and
    matched; the catalogue side is broadcast after its size is checked.
    Unmatched and NULL spellings keep their text and get a NULL id.
    """
    counts = spellings.groupBy(F.col("provincia").alias("provincia_original")).agg(
        F.count(F.lit(1)).alias("n_filas"))
    cat = catalogue.select(fold_province(F.col("provincia")).alias("_fold"),
                           F.col("idprovincia").alias("_id"), F.col("provincia").alias("_name"))
    matched = counts.withColumn("_fold", fold_province(F.col("provincia_original"))).join(
        broadcast_if_small(cat), "_fold", "left")
    return matched.select(
        "provincia_original", F.col("_id").alias("idprovincia"),
        F.coalesce(F.col("_name"), F.col("provincia_original")).alias("provincia"),
        F.col("n_filas").cast("bigint"))


def dim_estacion(raw_prices: DataFrame, raw_hist: DataFrame) -> DataFrame:
    """Every station that the board or the trusted history places on the map, with what was last known of it.

    A station is a firm's id at exact coordinates.  Each text is its latest known
    one, whatever the others were at that time.
    """
    station, texts = ["idempresa", "latitud", "longitud"], ["empresa", "empresabandera", "direccion", "localidad", "provincia"]
    seen = lambda raw, on_board: raw.where("latitud is not null and longitud is not null").select(
        *station, "fecha_vigencia", *texts, F.lit(on_board).alias("en_tablero"))
    # A station repeats its texts in most reports.  Times alone are summarised by hashing; the greatest texts need sorted rows.
    spans = (seen(raw_prices, True).unionByName(seen(raw_hist.where(in_year_range()), False)).groupBy(*station, *texts)
             .agg(F.min("fecha_vigencia").alias("desde"), F.max("fecha_vigencia").alias("hasta"), F.max("en_tablero").alias("en_tablero"))
             .withColumn("provincia", title_case("provincia")))
    # A struct is compared field by field, and NULL comes first.
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("hasta", c)))[c].alias("bandera" if c == "empresabandera" else c)
    return spans.groupBy(*station).agg(*[latest(c) for c in texts], F.min("desde").alias("primera_vigencia"),
                                       F.max("hasta").alias("ultima_vigencia"), F.max("en_tablero").alias("en_tablero"))


def fold_firm(c: Column) -> Column:
    """Matching form of a firm's name: upper case, without accents, letters and digits only."""
    plain = F.translate(F.upper(c), ACCENTED, PLAIN)
    return F.regexp_replace(plain, r"[^\p{L}\p{N}]", "")


def empresas_nombres_parecidos(names: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of spellings in the column ``empresa`` whose folded names are at most ``edits`` apart.

    Rows are counted per spelling first, so the comparison only grows with the
    number of different names.
    """
    spellings = (names.where("empresa is not null").groupBy("empresa").agg(F.count("*").alias("filas"))
                 .withColumn("nombre", fold_firm(F.col("empresa"))).where("nombre != ''"))
    folded = spellings.select("nombre").distinct()
    close = close_texts(folded, "nombre", edits)
    same = folded.select(F.col("nombre").alias("a"), F.col("nombre").alias("b"), F.lit(0).cast("long").alias("distancia"))
    pairs = close.union(close.select("b", "a", "distancia")).union(same)
    side = lambda name, key: spellings.select(F.col("nombre").alias(key), F.col("empresa").alias(f"empresa_{name}"), F.col("filas").alias(f"filas_{name}"))
    return (pairs.join(side("a", "a"), "a").join(side("b", "b"), "b").where("empresa_a < empresa_b")
            .select("empresa_a", "empresa_b", "distancia", "filas_a", "filas_b"))
