"""Planning queries: stock, transfers, docks, bikes and new stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.plans import itineraries, openings, stock
from velostat.queries.common import (DEFAULT_PERIOD, VALID_MOVEMENTS_SQL, movements, study_trips,
                                     with_trips)
from velostat.sources.movements import canonical_trips, select_files
from velostat.sources.tables import read_table


def daily_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and docks each station needs at midnight to get through the day."""
    return stock.daily_stock_need(study_trips(spark, data_dir), read_table(spark, data_dir, "stations"))


def nightly_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to truck between stations each night with the least kilometres."""
    return stock.nightly_transfer_plan(study_trips(spark, data_dir),
                                       read_table(spark, data_dir, "stations"))


def dock_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dock's spell without use in which its station was busiest."""
    records = select_files(movements(spark, data_dir), DEFAULT_PERIOD)
    return stock.dock_idle_spells(canonical_trips(records, "idunplug_base", "idplug_base"))


def station_opening_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a station's opening changed the departures of its neighbours."""
    return openings.station_opening_impact(study_trips(spark, data_dir),
                                           read_table(spark, data_dir, "stations"))


def bike_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken chains of trips of one bike, from dock to dock."""
    records = select_files(movements(spark, data_dir), DEFAULT_PERIOD)
    return itineraries.bike_itineraries(canonical_trips(records, "ingested_at", *itineraries.DOCK_COLUMNS))


# Per station and day the lowest and highest level, hour by hour, against the
# docks of the catalog.
DAILY_STOCK_NEED_SQL = with_trips("""
WITH kept AS (SELECT *, hour + travel_time // 3600 AS h FROM trips WHERE travel_time BETWEEN 0 AND 86400),
moves AS (SELECT origin AS station, trip_date AS day, hour, -1 AS bikes FROM kept
          UNION ALL SELECT destination, trip_date + CAST(h // 24 AS INT), h % 24, 1 FROM kept),
hourly AS (SELECT station, day, hour, sum(bikes) AS n FROM moves GROUP BY ALL),
levels AS (SELECT station, day, sum(n) OVER (PARTITION BY station, day ORDER BY hour) AS level FROM hourly),
need AS (SELECT station, CAST(day AS DATE) AS day, CAST(greatest(-min(level), 0) AS BIGINT) AS bikes_needed,
                CAST(greatest(max(level), 0) AS BIGINT) AS docks_needed FROM levels GROUP BY ALL)
SELECT need.*, total_bases, bikes_needed + docks_needed <= total_bases AS fits
FROM need LEFT JOIN (SELECT DISTINCT station_id, total_bases FROM stations) ON station = station_id""")

# Every spell of every dock with the station's uses inside it, the greatest kept.
DOCK_IDLE_SPELLS_SQL = with_trips(f"""
WITH rows AS (SELECT * FROM ({VALID_MOVEMENTS_SQL}) WHERE source_file IN (SELECT source_file FROM trips)),
uses AS (SELECT idunplug_station AS station, idunplug_base AS dock, CAST(ts AS DATE) AS day FROM rows
         UNION ALL SELECT idplug_station, idplug_base, CAST(ts AS DATE) FROM rows),
days AS (SELECT station, dock, day, count(*) AS n, lead(day) OVER (PARTITION BY station, dock ORDER BY day) AS again
         FROM uses WHERE dock IS NOT NULL GROUP BY station, dock, day),
station_days AS (SELECT station, day, count(*) AS n FROM uses GROUP BY station, day),
spells AS (SELECT d.station, d.dock, d.day, d.again, any_value(d.n) AS n, coalesce(sum(s.n), 0) AS missed
           FROM days d LEFT JOIN station_days s
           ON s.station = d.station AND s.day > d.day AND (d.again IS NULL OR s.day < d.again) GROUP BY ALL)
SELECT station, dock, CAST(sum(n) OVER same AS BIGINT) AS uses, day AS last_used, again AS used_again,
       CAST(missed AS BIGINT) AS missed
FROM spells WINDOW same AS (PARTITION BY station, dock)
QUALIFY row_number() OVER (PARTITION BY station, dock ORDER BY missed DESC, day) = 1""")

# Counts in the 28 days before and from the opening, for stations within 500 m.
STATION_OPENING_IMPACT_SQL = with_trips("""
WITH s AS (SELECT DISTINCT station_id, opened_on, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT a.station_id AS new_station, a.opened_on AS o, b.station_id AS neighbour,
                 2 * 6371.0 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                                        + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_km
          FROM s a JOIN s b ON a.station_id != b.station_id AND b.opened_on < a.opened_on - 28
          WHERE a.opened_on - 28 >= (SELECT min(trip_date) FROM trips)
            AND a.opened_on + 27 <= (SELECT max(trip_date) FROM trips)),
counts AS (SELECT new_station, neighbour, distance_km,
    (SELECT count(*) FROM trips WHERE origin = neighbour AND trip_date >= o - 28 AND trip_date < o) AS db,
    (SELECT count(*) FROM trips WHERE origin = neighbour AND trip_date >= o AND trip_date < o + 28) AS da,
    (SELECT count(*) FROM trips WHERE trip_date >= o - 28 AND trip_date < o) AS sb,
    (SELECT count(*) FROM trips WHERE trip_date >= o AND trip_date < o + 28) AS sa
  FROM pairs WHERE distance_km <= 0.5)
SELECT *, CASE WHEN db > 0 AND sb > 0 AND sa > 0 THEN (da / db) / (sa / sb) - 1 END AS relative_change FROM counts""")

# Every arrival with the next departure from its dock, kept where that
# departure's last arrival is the same one; then chain by chain.
BIKE_ITINERARIES_SQL = with_trips(f"""
, t AS (SELECT trip_id, idunplug_station AS o, idunplug_base AS ob, idplug_station AS d, idplug_base AS db, travel_time AS s,
               epoch_us(ts) // 3600000000 AS h1, epoch_us(ts) // 3600000000 + travel_time // 3600 AS h2
        FROM ({VALID_MOVEMENTS_SQL}) WHERE source_file IN (SELECT source_file FROM trips)
          AND travel_time BETWEEN 0 AND 86400 AND idunplug_base IS NOT NULL AND idplug_base IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, CAST(ts AS DATE), hour(ts),
                                   travel_time, o, ob, d, db) = 1),
near AS (SELECT a.trip_id AS a, b.trip_id AS b, a.h2, b.h1 FROM t a JOIN t b ON a.d = b.o AND a.db = b.ob AND b.h1 > a.h2),
links AS (SELECT a, b FROM near QUALIFY row_number() OVER (PARTITION BY a ORDER BY h1, b) = 1
                                    AND row_number() OVER (PARTITION BY b ORDER BY h2 DESC, a DESC) = 1),
chains AS (SELECT trip_id AS first_trip, trip_id AS last_trip, 1 AS n, s FROM t WHERE trip_id NOT IN (SELECT b FROM links)
           UNION ALL SELECT first_trip, b, n + 1, chains.s + t.s
           FROM chains JOIN links ON a = last_trip JOIN t ON t.trip_id = b)
SELECT first_trip, last_trip, n AS trips, f.o AS from_station, l.d AS to_station, CAST(chains.s AS BIGINT) AS ridden_seconds
FROM chains JOIN t f ON f.trip_id = first_trip JOIN t l ON l.trip_id = last_trip
WHERE last_trip NOT IN (SELECT a FROM links)""")
