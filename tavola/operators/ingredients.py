"""Recipes, modifiers, per-pizza labels and ingredient use.

Labels need only name lookups, which are broadcast joins on each pizza row.
Ingredient lists and ingredient use depend only on a pizza's pizza_id and four
modifier slots, so that work is done once per distinct combination (a small
aggregate) and, for the per-pizza lists, joined back to the pizza rows on a
null-safe key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions import parsing as P
from tavola.operators.cleaning import EXCLUSION_SLOTS, EXTRAS_SLOTS, PIZZA_CTES_SQL, SLOT_COLUMNS, delivered

COMBO_KEYS = ("pizza_id",) + SLOT_COLUMNS

# The combinations of known slots that get a label.
LABEL_SHAPES = ("", "exclusion_1", "extras_1", "exclusion_1 extras_1 extras_2", " ".join(SLOT_COLUMNS))

# Display name used in printed lists for the pizza stored as 'Meatlovers'.
DISPLAY_NAMES = {"Meatlovers": "Meat Lovers"}
# The fixed double-portion marks of the printed recipe lists: pizza 1 prints
# eight names with '2x' on the first; others print six with '2x' on the fifth.
DOUBLE_FIRST_PIZZA_ID = 1
DOUBLE_FIRST_COUNT = 8
DOUBLE_FIFTH_COUNT = 6
DOUBLE_FIFTH_POSITION = 5


def display_name(name: Column) -> Column:
    out = name
    for stored, shown in DISPLAY_NAMES.items():
        out = F.when(name == stored, F.lit(shown)).otherwise(out)
    return out


def combos(co: DataFrame) -> DataFrame:
    """Distinct (pizza_id, slots) combinations with their pizza counts ``n``."""
    return co.groupBy(*COMBO_KEYS).agg(F.count(F.lit(1)).alias("n"))


def _join_back(co: DataFrame, per_combo: DataFrame, value: str) -> DataFrame:
    keyed = per_combo.select(*[F.col(k).alias(f"_combo_{k}") for k in COMBO_KEYS], value)
    cond = [F.col(k).eqNullSafe(F.col(f"_combo_{k}")) for k in COMBO_KEYS]
    # Only the combinations are held in memory; the pizza rows stream past them unsorted.
    return co.join(keyed.hint("shuffle_hash"), cond, "left").select("order_id", "pizza_id", value)


def recipe_ids(recipes: DataFrame) -> DataFrame:
    return recipes.select("pizza_id", F.array_distinct(P.topping_ids(F.col("toppings"))).alias("recipe"))


def standard_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per pizza type and known topping of its recipe."""
    ids = (recipe_ids(recipes).join(names, "pizza_id", "inner")
           .select(F.explode("recipe").alias("topping_id"), F.col("pizza_name").alias("pizza_type")))
    return ids.join(toppings, "topping_id", "inner").select("topping_id", "topping_name", "pizza_type")


def _top_slot_topping(co: DataFrame, toppings: DataFrame, slots) -> DataFrame:
    ids = (co.select(*slots).unpivot([], list(slots), "slot", "topping_id")
           .where(F.col("topping_id").isNotNull()))
    top = (ids.groupBy("slot", "topping_id").agg(F.count(F.lit(1)).alias("freq"))
           .orderBy(F.desc("freq"), F.asc("topping_id")).limit(1))
    return (top.withColumn("topping_id", F.col("topping_id").cast("bigint"))
            .join(toppings, "topping_id", "inner").select("topping_name"))


def most_common_extra(co: DataFrame, toppings: DataFrame) -> DataFrame:
    """Name of the (slot, id) with the most extras; slots are counted separately."""
    return _top_slot_topping(co, toppings, EXTRAS_SLOTS)


def most_common_exclusion(co: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_slot_topping(co, toppings, EXCLUSION_SLOTS)


def modifier_topping_counts(co: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per topping id: exclusion and extras slots holding it, both slots together."""
    slots = (co.select(*SLOT_COLUMNS).unpivot([], list(SLOT_COLUMNS), "slot", "topping_id")
             .where(F.col("topping_id").isNotNull()))
    is_exclusion = F.col("slot").isin(*EXCLUSION_SLOTS)
    counts = slots.groupBy(F.col("topping_id").cast("bigint").alias("topping_id")).agg(
        F.count_if(is_exclusion).alias("n_exclusions"), F.count_if(~is_exclusion).alias("n_extras"))
    return counts.join(toppings, "topping_id", "left").select(
        "topping_id", "topping_name", "n_exclusions", "n_extras")


def _slot_names(per_combo: DataFrame, toppings: DataFrame) -> DataFrame:
    out = per_combo
    for slot in SLOT_COLUMNS:
        lookup = toppings.select(F.col("topping_id").alias(f"_{slot}_id"), F.col("topping_name").alias(f"{slot}_name"))
        out = out.join(lookup, out[slot].cast("bigint") == lookup[f"_{slot}_id"], "left").drop(f"_{slot}_id")
    return out


def _item_label(name: Column) -> Column:
    """The name, then the known exclusions and the known extras; NULL without a name."""
    parts = [name]
    for title, slots in ((" - Exclude ", EXCLUSION_SLOTS), (" - Extra ", EXTRAS_SLOTS)):
        listed = F.concat_ws(", ", *[f"{s}_name" for s in slots])
        known = F.coalesce(*[F.col(f"{s}_name") for s in slots]).isNotNull()
        parts.append(F.when(known, F.concat(F.lit(title), listed)).otherwise(F.lit("")))
    return F.concat(*parts)


def _named_orders(co: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    # Names and toppings are small fixed dimensions: these lookups are broadcast
    # joins on each pizza row, one pass with no shuffle.
    return _slot_names(co.join(names, "pizza_id", "left"), toppings)


def order_item_labels(co: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Label per ordered pizza whose known slots are one of ``LABEL_SHAPES``; others give NULL."""
    shape = F.concat_ws(" ", *[F.when(F.col(f"{s}_name").isNotNull(), F.lit(s)) for s in SLOT_COLUMNS])
    name = F.when(shape == "", F.col("pizza_name")).otherwise(F.coalesce("pizza_name", F.lit("")))
    return _named_orders(co, names, toppings).select(
        "order_id", "pizza_id", F.when(shape.isin(*LABEL_SHAPES), _item_label(name)).alias("summary"))


def order_item_labels_all_shapes(co: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Label per ordered pizza for every combination of known exclusions and extras."""
    return _named_orders(co, names, toppings).select(
        "order_id", "pizza_id", _item_label(display_name(F.col("pizza_name"))).alias("summary"))


def recipe_ingredient_lists(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One printed list per named recipe, in stored order, with the fixed '2x' marks."""
    pieces = (recipes.join(names, "pizza_id", "inner")
              .select("pizza_id", "pizza_name", F.posexplode(F.split("toppings", P.LIST_SEPARATOR)))
              .withColumn("topping_id", F.col("col").try_cast("bigint")))
    named = pieces.join(toppings, "topping_id", "left")
    lists = named.groupBy("pizza_id", "pizza_name").agg(F.sort_array(F.collect_list(
        F.struct("pos", F.coalesce("topping_name", F.lit("")).alias("name")))).alias("items"))
    ordered = F.transform("items", lambda s: s["name"])
    first_marked = F.concat(F.lit("2x"), F.array_join(F.slice(ordered, 1, DOUBLE_FIRST_COUNT), ", "))
    fifth = F.transform(F.slice(ordered, 1, DOUBLE_FIFTH_COUNT),
                        lambda x, i: F.when(i == DOUBLE_FIFTH_POSITION - 1, F.concat(F.lit("2x"), x)).otherwise(x))
    body = F.when(F.col("pizza_id") == DOUBLE_FIRST_PIZZA_ID, first_marked).otherwise(F.array_join(fifth, ", "))
    return lists.select("pizza_id", F.concat(display_name(F.col("pizza_name")), F.lit(": "), body)
                        .alias("ing_summary"))


def _combo_toppings(per_combo: DataFrame, recipes: DataFrame) -> DataFrame:
    """(combo keys, n, topping_id, k): topping quantities of each combination.

    Each distinct recipe id counts 1 unless it is excluded; each filled extras
    slot adds 1. Combinations without any topping keep one row with NULL id.
    """
    with_recipe = per_combo.join(recipe_ids(recipes), "pizza_id", "left")
    kept = F.filter(F.coalesce("recipe", F.array().cast("array<bigint>")),
                    lambda x: ~(x.eqNullSafe(F.col("exclusion_1").cast("bigint"))
                                | x.eqNullSafe(F.col("exclusion_2").cast("bigint"))))
    extras = F.filter(F.array(*[F.col(s).cast("bigint") for s in EXTRAS_SLOTS]), lambda x: x.isNotNull())
    exploded = with_recipe.select(*COMBO_KEYS, "n", F.explode_outer(F.concat(kept, extras)).alias("topping_id"))
    return exploded.groupBy(*COMBO_KEYS, "n", "topping_id").agg(F.count("topping_id").alias("k"))


def _known_recipes(recipes: DataFrame, known: DataFrame) -> DataFrame:
    """(pizza_id, n_recipes, recipe): the named toppings of each pizza, with the number ``k`` of recipe rows that hold them."""
    parts = (recipe_ids(recipes).select("pizza_id", F.posexplode_outer("recipe").alias("pos", "topping_id"))
             .groupBy("pizza_id", "topping_id")
             .agg(F.count("topping_id").alias("k"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first")))
    entries = F.transform("topping_names", lambda name: F.struct(name.alias("topping_name"), "topping_id", "k"))
    return (parts.join(known, "topping_id", "left").groupBy("pizza_id")
            .agg(F.sum("first").alias("n_recipes"), F.flatten(F.collect_list(entries)).alias("recipe")))


def _lacking(slot: str, earlier: list[str]) -> Column:
    """The toppings of an extras slot that neither the recipe nor an earlier slot holds, in the form of ``recipe``."""
    extra = F.col(slot)
    held = F.exists("recipe", lambda x: x["topping_id"] == extra)
    for other in earlier:
        held = F.coalesce(held, F.lit(False)) | extra.eqNullSafe(F.col(other))
    entries = F.transform(f"{slot}_names", lambda name: F.struct(
        name.alias("topping_name"), extra.cast("bigint").alias("topping_id"), F.lit(0).cast("bigint").alias("k")))
    return F.coalesce(F.when(~F.coalesce(held, F.lit(False)), entries), F.array())


def ordered_pizza_ingredient_lists(co: DataFrame, recipes: DataFrame, names: DataFrame,
                                   toppings: DataFrame) -> DataFrame:
    """Alphabetical ingredient list of each ordered pizza after its modifiers, 'kx' for k >= 2."""
    known = toppings.groupBy("topping_id").agg(F.collect_list("topping_name").alias("topping_names"))
    # Recipes are a small fixed dimension like names and toppings, but Spark overrates the size of derived tables.
    per_combo = (co.select(*COMBO_KEYS).distinct().join(names, "pizza_id", "left")
                 .join(F.broadcast(_known_recipes(recipes, known)), "pizza_id", "left"))
    for slot in EXTRAS_SLOTS:
        per_combo = per_combo.join(F.broadcast(known.toDF(slot, f"{slot}_names")), slot, "left")

    def listed(entry: Column) -> Column:
        held = lambda slot: entry["topping_id"].eqNullSafe(F.col(slot))
        extras = sum(held(s).cast("int") for s in EXTRAS_SLOTS)
        k = (F.when(held("exclusion_1") | held("exclusion_2"), 0).otherwise(entry["k"])
             + extras * F.coalesce("n_recipes", F.lit(1)))
        name = entry["topping_name"]
        return F.when(k > 0, F.struct(name.alias("name"), F.when(k >= 2, F.concat(k.cast("string"), F.lit("x"), name))
                                      .otherwise(name).alias("text")))

    entries = F.concat(F.coalesce("recipe", F.array()), _lacking("extras_1", []), _lacking("extras_2", ["extras_1"]))
    items = F.sort_array(F.transform(entries, listed))
    return _join_back(co, per_combo.select(*COMBO_KEYS, F.when(F.col("pizza_name").isNotNull(), F.concat(
        display_name(F.col("pizza_name")), F.lit(": "), F.array_join(items["text"], ", "))).alias("ing_list")), "ing_list")


def ingredient_usage(co: DataFrame, ro: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Total quantity of each known topping over delivered pizzas."""
    quantities = _combo_toppings(combos(delivered(co, ro)), recipes).where(F.col("topping_id").isNotNull())
    totals = quantities.groupBy("topping_id").agg(F.sum(F.col("n") * F.col("k")).alias("quantity"))
    return (totals.join(toppings, "topping_id", "inner").where(F.col("quantity") > 0)
            .select("topping_id", "topping_name", "quantity"))


# Reference SQL (DuckDB dialect) over the raw tables.

_RECIPE_IDS_SQL = """
SELECT pizza_id, UNNEST(list_distinct(list_transform(string_split(toppings, ', '), lambda x: TRY_CAST(x AS BIGINT))))
       AS topping_id
FROM pizza_recipes"""

_SQL_DISPLAY_NAME = "CASE WHEN pizza_name = 'Meatlovers' THEN 'Meat Lovers' ELSE pizza_name END"

STANDARD_INGREDIENTS_SQL = f"""
SELECT t.topping_id, t.topping_name, n.pizza_name AS pizza_type
FROM ({_RECIPE_IDS_SQL}) r JOIN pizza_names n USING (pizza_id) JOIN pizza_toppings t USING (topping_id)"""


def _top_slot_sql(first: str, second: str) -> str:
    return f"""
WITH {PIZZA_CTES_SQL},
s AS (SELECT 1 AS slot, {first} AS id FROM co UNION ALL SELECT 2, {second} FROM co),
top AS (SELECT slot, id, count(*) AS freq FROM s WHERE id IS NOT NULL GROUP BY 1, 2 ORDER BY freq DESC, id LIMIT 1)
SELECT t.topping_name FROM top JOIN pizza_toppings t ON t.topping_id = top.id"""


MOST_COMMON_EXTRA_SQL = _top_slot_sql("extras_1", "extras_2")
MOST_COMMON_EXCLUSION_SQL = _top_slot_sql("exclusion_1", "exclusion_2")

MODIFIER_TOPPING_COUNTS_SQL = f"""
WITH {PIZZA_CTES_SQL},
s AS (SELECT 'x' AS k, exclusion_1 AS id FROM co UNION ALL SELECT 'x', exclusion_2 FROM co
      UNION ALL SELECT 'e', extras_1 FROM co UNION ALL SELECT 'e', extras_2 FROM co)
SELECT s.id::BIGINT AS topping_id, t.topping_name, count(*) FILTER (WHERE k = 'x')::BIGINT AS n_exclusions,
       count(*) FILTER (WHERE k = 'e')::BIGINT AS n_extras
FROM s LEFT JOIN pizza_toppings t ON t.topping_id = s.id WHERE s.id IS NOT NULL GROUP BY 1, 2"""

_LABEL_NAMES_SQL = f"""
WITH {PIZZA_CTES_SQL},
l AS (SELECT co.order_id, co.pizza_id, n.pizza_name, t1.topping_name AS e1, t2.topping_name AS e2,
             t3.topping_name AS x1, t4.topping_name AS x2
      FROM co LEFT JOIN pizza_names n USING (pizza_id)
      LEFT JOIN pizza_toppings t1 ON t1.topping_id = co.exclusion_1
      LEFT JOIN pizza_toppings t2 ON t2.topping_id = co.exclusion_2
      LEFT JOIN pizza_toppings t3 ON t3.topping_id = co.extras_1
      LEFT JOIN pizza_toppings t4 ON t4.topping_id = co.extras_2)"""

_SQL_LABEL_CHANGES = """CASE WHEN e1 IS NOT NULL OR e2 IS NOT NULL THEN ' - Exclude ' || concat_ws(', ', e1, e2) ELSE '' END
  || CASE WHEN x1 IS NOT NULL OR x2 IS NOT NULL THEN ' - Extra ' || concat_ws(', ', x1, x2) ELSE '' END"""

ORDER_ITEM_LABELS_SQL = f"""{_LABEL_NAMES_SQL}
SELECT order_id, pizza_id, CASE WHEN shape IN ('', 'e1', 'x1', 'e1 x1 x2', 'e1 e2 x1 x2')
  THEN CASE WHEN shape = '' THEN pizza_name ELSE coalesce(pizza_name, '') END || {_SQL_LABEL_CHANGES} END AS summary
FROM (SELECT *, concat_ws(' ', CASE WHEN e1 IS NOT NULL THEN 'e1' END, CASE WHEN e2 IS NOT NULL THEN 'e2' END,
                          CASE WHEN x1 IS NOT NULL THEN 'x1' END, CASE WHEN x2 IS NOT NULL THEN 'x2' END) AS shape FROM l)"""

ORDER_ITEM_LABELS_ALL_SHAPES_SQL = f"""{_LABEL_NAMES_SQL}
SELECT order_id, pizza_id, {_SQL_DISPLAY_NAME} || {_SQL_LABEL_CHANGES} AS summary
FROM l"""

RECIPE_INGREDIENT_LISTS_SQL = f"""
WITH r AS (SELECT pizza_id, pizza_name, UNNEST(string_split(toppings, ', ')) AS piece,
                  generate_subscripts(string_split(toppings, ', '), 1) AS pos
           FROM pizza_recipes JOIN pizza_names USING (pizza_id)),
nm AS (SELECT r.*, coalesce(t.topping_name, '') AS name
       FROM r LEFT JOIN pizza_toppings t ON t.topping_id = TRY_CAST(r.piece AS BIGINT))
SELECT pizza_id, {_SQL_DISPLAY_NAME} || ': ' || CASE WHEN pizza_id = 1
         THEN '2x' || string_agg(name, ', ' ORDER BY pos) FILTER (WHERE pos <= 8)
         ELSE string_agg(CASE WHEN pos = 5 THEN '2x' || name ELSE name END, ', ' ORDER BY pos) FILTER (WHERE pos <= 6)
       END AS ing_summary
FROM nm GROUP BY pizza_id, pizza_name"""

ORDERED_PIZZA_INGREDIENT_LISTS_SQL = f"""
WITH {PIZZA_CTES_SQL},
c AS (SELECT DISTINCT pizza_id, exclusion_1, exclusion_2, extras_1, extras_2 FROM co),
contrib AS (
  SELECT c.*, r.topping_id FROM c JOIN ({_RECIPE_IDS_SQL}) r USING (pizza_id)
   WHERE r.topping_id IS DISTINCT FROM c.exclusion_1 AND r.topping_id IS DISTINCT FROM c.exclusion_2
  UNION ALL SELECT c.*, extras_1 FROM c WHERE extras_1 IS NOT NULL
  UNION ALL SELECT c.*, extras_2 FROM c WHERE extras_2 IS NOT NULL),
k AS (SELECT pizza_id, exclusion_1, exclusion_2, extras_1, extras_2, topping_id, count(*) AS k
      FROM contrib GROUP BY ALL),
named AS (SELECT pizza_id, exclusion_1, exclusion_2, extras_1, extras_2,
                 string_agg(CASE WHEN k >= 2 THEN CAST(k AS VARCHAR) || 'x' || topping_name ELSE topping_name END,
                            ', ' ORDER BY topping_name) AS items
          FROM k JOIN pizza_toppings USING (topping_id) GROUP BY ALL)
SELECT co.order_id, co.pizza_id,
       CASE WHEN n.pizza_name IS NOT NULL
            THEN CASE WHEN n.pizza_name = 'Meatlovers' THEN 'Meat Lovers' ELSE n.pizza_name END
                 || ': ' || coalesce(named.items, '') END AS ing_list
FROM co LEFT JOIN pizza_names n USING (pizza_id)
LEFT JOIN named ON named.pizza_id IS NOT DISTINCT FROM co.pizza_id
 AND named.exclusion_1 IS NOT DISTINCT FROM co.exclusion_1 AND named.exclusion_2 IS NOT DISTINCT FROM co.exclusion_2
 AND named.extras_1 IS NOT DISTINCT FROM co.extras_1 AND named.extras_2 IS NOT DISTINCT FROM co.extras_2"""

INGREDIENT_USAGE_SQL = f"""
WITH {PIZZA_CTES_SQL},
c AS (
  SELECT r.topping_id FROM dco JOIN ({_RECIPE_IDS_SQL}) r USING (pizza_id)
   WHERE r.topping_id IS DISTINCT FROM dco.exclusion_1 AND r.topping_id IS DISTINCT FROM dco.exclusion_2
  UNION ALL SELECT extras_1 FROM dco WHERE extras_1 IS NOT NULL
  UNION ALL SELECT extras_2 FROM dco WHERE extras_2 IS NOT NULL)
SELECT t.topping_id, t.topping_name, count(*)::BIGINT AS quantity
FROM c JOIN pizza_toppings t USING (topping_id) GROUP BY 1, 2"""
