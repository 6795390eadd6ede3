"""One job per question: ``job(spark, root)`` reads the store under ``root``.

``root`` is a folder holding one ``<table>.parquet`` per store table. Every
job loads the tables lazily with checked schemas and returns a lazy
DataFrame; jobs that write tables put them under the session's
``spark.checkpoint.dir`` and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    affinity,
    approx,
    baskets,
    cubes,
    evidence,
    hierarchy,
    markets,
    outlook,
    quality,
    reps,
    selections,
    shares,
    similar_sets,
    timeline,
)
from tillroll.plans import reports
from tillroll.session import fresh_location, stable_location
from tillroll.sources import catalog
from tillroll.sources.store import load_store, store_state, load_store_tables as _load_store_tables, \
    register_store


# Four analyses and their steps.

def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Top ten genres by lines sold in the USA and their share of its lines."""
    return shares.category_share(load_store(spark, root), market="USA", k=10)


def rep_sales(spark: SparkSession, root: str) -> DataFrame:
    """Header sales credited to each representative name."""
    return reps.rep_sales(load_store(spark, root))


def market_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, sales, order value and value per buyer by pooled market."""
    return markets.market_metrics(load_store(spark, root))


def bundle_purchase_mix(spark: SparkSession, root: str) -> DataFrame:
    """Whole-album invoices versus the rest, as counts and shares of all headers."""
    store = load_store(spark, root)
    return baskets.bundle_purchase_mix(store.invoice_line, store.track, store.invoice)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Header totals per customer with the customer's representative."""
    return reps.customer_spend(load_store(spark, root))


def pool_rare_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's market, 'Other' for one-customer countries."""
    buyer = load_store(spark, root).buyer.select("customer_id", "country")
    return markets.pool_rare_groups(buyer, "country", max_size=1, label="Other")


def classify_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Whole-album flag of every invoice on the lines."""
    store = load_store(spark, root)
    return baskets.classify_baskets(store.invoice_line, store.track)


# Report tables.

def share_labels(spark: SparkSession, root: str) -> DataFrame:
    """Truncated whole-percent chart labels of the USA category shares."""
    return shares.share_labels(category_share(spark, root))


def rep_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Representatives by ascending credited sales."""
    return reps.rep_ranking(rep_sales(spark, root))


def sales_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each pooled market's fraction of all line sales."""
    return markets.sales_breakdown(markets.market_table(load_store(spark, root)))


def percent_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each pooled market's percent of buyers and of sales."""
    return markets.percent_of_total(markets.market_table(load_store(spark, root)))


def deviation_from_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each market's average order against the unweighted mean of markets."""
    return markets.deviation_from_mean(market_metrics(spark, root))


def market_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Value per buyer of every unpooled market."""
    return markets.market_customer_value(market_metrics(spark, root))


# Catalog and SQL.

def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load, check and register the six tables; rows read and distinct keys."""
    return _load_store_tables(spark, root)


# A caller's query: invoices and header sales per billing market above a size.
SALES_BY_BILLING_MARKET_SQL = """
SELECT billing_country, count(*) AS invoices, CAST(sum(total) AS DOUBLE) AS sales
FROM invoice WHERE total >= :min_total GROUP BY billing_country
"""


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    """Run a caller's SQL (header sales per billing market) over the store views."""
    register_store(load_store(spark, root))
    return catalog.query(spark, SALES_BY_BILLING_MARKET_SQL, {"min_total": 1})


def sql_command(spark: SparkSession, root: str) -> DataFrame:
    """Create and fill a table of lines per genre with SQL commands; read it back.

    The table lives in its own namespace, in a new folder under the
    checkpoint root, so repeated runs never collide and the store's
    namespace stays as loaded.
    """
    register_store(load_store(spark, root))
    location = fresh_location(spark, "sql_command")
    name = "tillroll_work.genre_lines_" + location.rsplit("-", 1)[-1]
    catalog.execute(spark, f"CREATE DATABASE IF NOT EXISTS tillroll_work "
                           f"LOCATION '{location}/warehouse'")
    catalog.execute(spark, f"CREATE TABLE {name} (genre STRING, lines BIGINT) USING parquet "
                           f"LOCATION '{location}/genre_lines'")
    catalog.execute(spark, f"""
        INSERT INTO {name}
        SELECT g.name, count(*) FROM (SELECT DISTINCT invoice_line_id, track_id FROM invoice_line) l
        JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
        GROUP BY g.name""")
    return spark.table(name)


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables and views of a session holding only the six registered store tables."""
    own = spark.newSession()
    register_store(load_store(own, root))
    return catalog.list_tables(own)


# Runs that write tables.

def store_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the four analyses and six reports; a rerun on the same input resumes from the log."""
    out = stable_location(spark, "store_report_run", root, store_state(spark, root))
    return reports.store_report_run(spark, root, out)


def sales_fact_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The wide per-line sales table, written once and read back."""
    return reports.write_sales_fact(spark, load_store(spark, root),
                                    stable_location(spark, "sales_fact_enriched", root, store_state(spark, root)))


def quarantine_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines pointing to no invoice or no known track, written beside the clean lines."""
    return reports.write_quarantine(spark, load_store(spark, root),
                                    stable_location(spark, "quarantine_orphan_lines", root, store_state(spark, root)))


# Data quality.

def validate_store(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations in the raw tables, one row per check."""
    return quality.validate_store(load_store(spark, root))


def header_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose header total disagrees with their lines."""
    return quality.header_line_reconciliation(load_store(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Line ids delivered more than once and how often."""
    return quality.duplicate_delivery_report(load_store(spark, root).invoice_line)


def late_invoice_report(spark: SparkSession, root: str) -> DataFrame:
    """Invoices dated before the latest date among smaller ids."""
    return timeline.late_invoice_report(load_store(spark, root).invoice)


def country_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country spellings equal up to case and surrounding spaces."""
    return quality.country_spelling_variants(load_store(spark, root).buyer)


def price_deviation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per track, lines charged other than the list price."""
    return quality.price_deviation_lines(load_store(spark, root))


def customers_without_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no invoice."""
    store = load_store(spark, root)
    return quality.customers_without_purchases(store.buyer, store.invoice)


def tracks_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Unsold and all catalog tracks per genre name."""
    return quality.tracks_never_sold(load_store(spark, root))


def emptiness_test(spark: SparkSession, root: str) -> DataFrame:
    """Invoice headers without lines."""
    store = load_store(spark, root)
    return quality.emptiness_test(store.invoice, store.invoice_line)


def is_null(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tracks missing an album or a genre."""
    return quality.is_null(load_store(spark, root).track)


# Baskets.

def set_equality(spark: SparkSession, root: str) -> DataFrame:
    """Per (invoice, album touched): equal sets, missing and extra tracks."""
    store = load_store(spark, root)
    return baskets.set_equality(store.invoice_line, store.track)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Hit-album tracks missing from each invoice that bought part of it."""
    store = load_store(spark, root)
    return baskets.except_distinct(store.invoice_line, store.track)


def sibling_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Album of each invoice's lowest track, its size and how much was bought."""
    store = load_store(spark, root)
    return baskets.sibling_lookup(store.invoice_line, store.track)


def bundle_mix_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Whole-album versus other invoices per customer country."""
    store = load_store(spark, root)
    return baskets.bundle_mix_by_market(store.invoice_line, store.track, store.invoice,
                                        store.buyer)


def album_completion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per album: invoices touching it and invoices that are exactly it."""
    store = load_store(spark, root)
    return baskets.album_completion_rate(store.invoice_line, store.track)


# Relational building blocks.

def correlated_count(spark: SparkSession, root: str) -> DataFrame:
    """Customers sharing each customer's country (0 for NULL)."""
    buyer = load_store(spark, root).buyer.select("customer_id", "country")
    return markets.group_sizes(buyer, "country", "market_customers")


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Invoices classed large (total >= 10.00) or small."""
    return selections.size_classes(load_store(spark, root).invoice, 10.00)


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Invoices billed to the USA or Canada, spelled exactly."""
    return selections.billed_to(load_store(spark, root).invoice, ["USA", "Canada"])


def lookup_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Rock's share among the USA top ten."""
    return shares.lookup_by_label(category_share(spark, root), "Rock")


def predicate_and(spark: SparkSession, root: str) -> DataFrame:
    """Unique lines with a positive price and a quantity above one."""
    return selections.multi_unit_paid_lines(load_store(spark, root).invoice_line)


def sort_pinned_last(spark: SparkSession, root: str) -> DataFrame:
    """Market positions by sales with 'Other' last."""
    return markets.sort_pinned_last(market_metrics(spark, root))


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum and mean of invoice header totals."""
    return selections.total_summary(load_store(spark, root).invoice)


# Wider analyses.

def genre_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue and its share per genre name."""
    return shares.genre_revenue(load_store(spark, root))


def rep_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap between the best and the worst representative."""
    return reps.rep_gap(rep_sales(spark, root))


def promising_markets(spark: SparkSession, root: str) -> DataFrame:
    """Markets whose orders and buyers are worth more than the typical market's."""
    return markets.promising_markets(markets.market_table(load_store(spark, root)))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and header sales by first-purchase year and year of sale."""
    return timeline.customer_cohorts(load_store(spark, root).invoice)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers per market with two or more invoices."""
    store = load_store(spark, root)
    return timeline.repeat_purchase_rate(store.invoice, store.buyer)


def rep_hierarchy_sales(spark: SparkSession, root: str) -> DataFrame:
    """Own and team header sales of every employee."""
    return hierarchy.rep_hierarchy_sales(spark, load_store(spark, root))


def employee_reporting_depth(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's depth, top manager and managers above."""
    return hierarchy.employee_reporting_depth(spark, load_store(spark, root).employee)


def category_share_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Top ten genres and shares for every market at once."""
    return shares.category_share_by_market(load_store(spark, root))


def market_metrics_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The market metrics per calendar year."""
    return markets.market_metrics_by_year(load_store(spark, root))


def rep_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Credited invoices and sales per representative name and year."""
    return reps.rep_sales_by_year(load_store(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, lines and revenue per month."""
    return timeline.monthly_revenue(load_store(spark, root))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks on most lines."""
    return affinity.top_tracks(load_store(spark, root))


def top_customers_per_rep(spark: SparkSession, root: str) -> DataFrame:
    """Each representative's three biggest customers."""
    return reps.top_customers_per_rep(load_store(spark, root))


def track_copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Track pairs bought together on at least twenty invoices."""
    return affinity.track_copurchase_pairs(load_store(spark, root).invoice_line, 20)


# Estimates and models.

def approx_buyers_per_market(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per market from HyperLogLog sketches."""
    store = load_store(spark, root)
    return approx.approx_buyers_per_market(store.invoice, store.buyer)


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks on at least 1% of lines, by a mergeable heavy-hitter summary."""
    return approx.approx_top_tracks(load_store(spark, root))


def approx_price_percentiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of charged price per genre."""
    return approx.approx_price_percentiles_by_genre(load_store(spark, root))


def sampled_category_share(spark: SparkSession, root: str) -> DataFrame:
    """USA category shares estimated from a 10% sample of lines."""
    return shares.sampled_category_share(load_store(spark, root), "USA", 0.1, seed=17)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers clustered into four spending segments."""
    return affinity.customer_segments(load_store(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten albums for each customer, from what is bought together."""
    return affinity.track_recommendations(load_store(spark, root))


def customer_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-quarter header sales per market from a monthly linear trend."""
    store = load_store(spark, root)
    return timeline.customer_spend_forecast(store.invoice, store.buyer)


# Further views of the same questions.

def album_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Header revenue of whole-album invoices versus the rest."""
    store = load_store(spark, root)
    return baskets.album_revenue_share(store.invoice_line, store.track, store.invoice)


def catalog_vs_sales_share(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of the catalogue beside its share of lines sold."""
    return shares.catalog_vs_sales_share(load_store(spark, root))


def market_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Order count, mean, spread and small-sample flag per pooled market."""
    return markets.market_confidence(load_store(spark, root))


# The genres the store's write-up reads together: punk, blues and pop.
CHOSEN_GENRES = ["Punk", "Blues", "Pop"]


def combined_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Lines of punk, blues and pop together and their share of all USA lines."""
    return shares.combined_category_share(load_store(spark, root), CHOSEN_GENRES, market="USA")


def rep_sales_per_tenure_day(spark: SparkSession, root: str) -> DataFrame:
    """Credited sales per day since hire, up to the latest invoice date."""
    return reps.rep_sales_per_tenure_day(load_store(spark, root))


# Decisions the figures above are for.

def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """All subtotals by year, market and genre, written as one table for dashboards."""
    path = fresh_location(spark, "sales_cube")
    cubes.sales_cube(load_store(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def album_cut_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Revenue kept if only the best-selling tracks of each album were bought."""
    store = load_store(spark, root)
    return baskets.album_cut_tradeoff(store.unique_lines(), store.track)


def rep_gap_explained(spark: SparkSession, root: str) -> DataFrame:
    """How much of each representative's gap to the best follows from hire dates."""
    store = load_store(spark, root)
    return reps.rep_gap_explained(reps.rep_sales(store), store.invoice)


def market_value_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Value per buyer and average order of each market, with 95% intervals."""
    return evidence.market_value_intervals(load_store(spark, root))


def new_customer_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each market's new customers spend like its earlier ones."""
    return evidence.new_customer_check(load_store(spark, root))


def customer_return_chance(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's chance to buy again within 90 days."""
    return outlook.customer_return_chance(load_store(spark, root).invoice)


def new_album_demand(spark: SparkSession, root: str) -> DataFrame:
    """How well each album would sell in the USA, judged without its own sales."""
    return outlook.new_album_demand(load_store(spark, root), spark.read.parquet(f"{root}/album.parquet"))


def genre_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a genre's share of USA sales moved to a new level."""
    return outlook.genre_trend_breaks(load_store(spark, root))


def playlist_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Playlists saved again with few or no changes."""
    return similar_sets.playlist_near_copies(spark.read.parquet(f"{root}/playlist_track.parquet"))
