"""DuckDB SQL queries for the market analytics."""

from tickgate.plans.shared_sql import AVERAGE_LIST, BAR_RANGE, CLEAN, RETURNS

_CANDLES = f"""{CLEAN},
candles AS (
    SELECT symbol, bar_day, arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, bar_time) AS close, count(*) AS bars
    FROM clean GROUP BY symbol, bar_day
)"""

_PEERS = f"""{RETURNS},
listed AS (SELECT * FROM moves JOIN listings USING (symbol)),
peers AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, industry_id, count(*) AS shared_returns,
           CASE WHEN min(a.bar_return) < max(a.bar_return) AND min(b.bar_return) < max(b.bar_return)
                THEN corr(a.bar_return, b.bar_return) END AS correlation
    FROM listed AS a JOIN listed AS b USING (industry_id, bar_time)
    WHERE a.symbol < b.symbol GROUP BY a.symbol, b.symbol, industry_id HAVING count(*) >= 30
)"""

AVERAGE_PRICES = f"SELECT symbol, {AVERAGE_LIST} FROM stocks GROUP BY symbol"

DAY_CANDLES = f"""
WITH {_CANDLES}
SELECT *, close::DOUBLE / lag(close) OVER (PARTITION BY symbol ORDER BY bar_day) - 1 AS day_change
FROM candles
"""

TOP_MOVERS = f"""
WITH {_CANDLES},
moved AS (SELECT bar_day, symbol, close::DOUBLE / open - 1 AS day_return FROM candles)
SELECT bar_day, CASE WHEN day_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (
           PARTITION BY bar_day, side ORDER BY abs(day_return) DESC, symbol))::INT AS place,
       symbol, company, day_return
FROM moved LEFT JOIN listings USING (symbol) WHERE day_return <> 0 QUALIFY place <= 5
"""

PRICE_GRID = f"""
WITH {CLEAN},
marks AS (
    SELECT symbol, bar_day,
           unnest(generate_series(bar_day, max(bar_time), INTERVAL 5 MINUTE)) AS grid_time
    FROM clean GROUP BY symbol, bar_day
)
SELECT marks.symbol, grid_time, close, date_diff('second', bar_time, grid_time) AS age_seconds
FROM marks ASOF JOIN clean
  ON marks.symbol = clean.symbol AND marks.bar_day = clean.bar_day AND grid_time >= bar_time
"""

MOVING_BANDS = f"""
WITH {CLEAN}
SELECT symbol, bar_time, close,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS moving_avg,
       moving_avg + 2 * stddev_pop(close) OVER recent AS upper_band,
       moving_avg - 2 * stddev_pop(close) OVER recent AS lower_band
FROM clean WINDOW recent AS (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING)
"""

EXPONENTIAL_AVERAGES = f"""
WITH {CLEAN},
histories AS (
    SELECT *, list(close::DOUBLE) OVER (PARTITION BY symbol ORDER BY bar_time) AS closes FROM clean
)
SELECT symbol, bar_time,
       list_reduce(closes, lambda mean, price: mean + 2 / 13 * (price - mean)) AS ema_fast,
       list_reduce(closes, lambda mean, price: mean + 2 / 27 * (price - mean)) AS ema_slow
FROM histories
"""

PRICE_SPIKES = f"""
WITH {RETURNS}
SELECT symbol, bar_time, bar_return, avg(abs(bar_return)) OVER recent AS baseline,
       CASE WHEN bar_return > 0 THEN 'up' ELSE 'down' END AS direction
FROM moves
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND abs(bar_return) >= 0.01 AND abs(bar_return) > 5 * baseline
"""

RISK_SUMMARY = f"""
WITH {RETURNS},
falls AS (
    SELECT *, 1 - close::DOUBLE / max(close) OVER (PARTITION BY symbol ORDER BY bar_time) AS fall
    FROM clean
)
SELECT symbol, count(*) AS bars,
       arg_max(close, bar_time)::DOUBLE / arg_min(close, bar_time) - 1 AS total_return,
       stddev_samp(bar_return) AS volatility, max(fall) AS max_drawdown,
       first(bar_time ORDER BY fall DESC, bar_time) FILTER (fall > 0) AS trough_time
FROM falls LEFT JOIN moves USING (symbol, bar_time) GROUP BY symbol
"""

CLIPPED_LIMITS = f"""
WITH RECURSIVE {RETURNS},
passes AS (
    SELECT symbol, 0 AS pass, list(bar_return) AS kept FROM moves GROUP BY symbol
    UNION ALL
    SELECT symbol, pass + 1, [r FOR r IN kept IF abs(r - mean) <= 4 * deviation] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE deviation > 0 AND len(inside) < len(kept)
)
SELECT symbol, max(len(kept)) OVER (PARTITION BY symbol) AS total_returns,
       len(kept) AS kept_returns, pass AS rounds,
       list_avg(kept) - 4 * list_stddev_pop(kept) AS lower_limit,
       list_avg(kept) + 4 * list_stddev_pop(kept) AS upper_limit
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY symbol)
"""

MARKET_BETAS = f"""
WITH {RETURNS},
paired AS (SELECT *, median(bar_return) OVER (PARTITION BY bar_time) AS market FROM moves)
SELECT symbol, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN regr_slope(bar_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(bar_return) < max(bar_return)
            THEN corr(bar_return, market) ** 2 END AS r_squared
FROM paired GROUP BY symbol HAVING observations >= 30
"""

INDUSTRY_CORRELATIONS = f"WITH {_PEERS} SELECT * FROM peers"

CO_MOVING_GROUPS = f"""
WITH RECURSIVE {_PEERS},
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS member, unnest([symbol_b, symbol_a]) AS peer
    FROM peers WHERE correlation >= 0.5
),
reached AS (
    SELECT symbol, symbol AS member FROM clean
    UNION
    SELECT symbol, peer FROM reached JOIN links USING (member)
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""

SECTOR_WEEKLY_ROLLUP = f"""
WITH {CLEAN},
placed AS (
    SELECT symbol, coalesce(sector, 'Unknown') AS field, {BAR_RANGE} AS swing,
           strftime(date_trunc('week', bar_day), '%Y-%m-%d') AS monday
    FROM clean LEFT JOIN listings USING (symbol)
)
SELECT ['sector_week', 'sector', 'week', 'total'][grouping(field, monday) + 1] AS grain,
       coalesce(field, 'ALL') AS sector, coalesce(monday, 'ALL') AS week_start, count(*) AS bars,
       count(DISTINCT symbol) AS symbols, avg(swing) AS avg_range
FROM placed GROUP BY CUBE (field, monday) HAVING bars > 0
"""

TRADING_DAY_PROFILE = f"""
WITH {CLEAN}
SELECT coalesce(venue, 'Unknown') AS venue,
       strftime(time_bucket(INTERVAL 30 MINUTE, bar_time), '%H:%M') AS half_hour, count(*) AS bars,
       bars / sum(bars) OVER (PARTITION BY coalesce(venue, 'Unknown')) AS bar_share,
       median({BAR_RANGE}) AS median_range
FROM clean LEFT JOIN listings USING (symbol) GROUP BY 1, 2
"""
