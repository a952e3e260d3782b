"""DuckDB SQL stating the expected rows of the queries whose result SQL can
state, paired with the library function that computes each one.  The SQL
constants live beside each query's code; this module only indexes them.
The tables are expected as views under their own names."""

from __future__ import annotations

from .plans import address_history as H
from .plans import addresses as A
from .plans import event_sessions as E
from .plans import ledger as L
from .plans import ledger_days as D
from .plans import ledger_states as T
from .plans import marts as K
from .plans import rollup_maintenance as M
from .plans import scheduling as W
from .plans import sensor_batches as B
from .plans import sensors as S

ORACLE_CASES = {
    "load_append": (L.load_append_query, L.LOAD_APPEND_SQL),
    "load_replace_table": (L.load_replace_table_query, L.LOAD_REPLACE_TABLE_SQL),
    "load_replace_partition": (D.load_replace_partition_query, D.LOAD_REPLACE_PARTITION_SQL),
    "load_update": (L.load_update_query, L.LOAD_UPDATE_SQL),
    "load_upsert": (L.load_upsert_query, L.LOAD_UPSERT_SQL),
    "rows_processed_per_load": (L.rows_processed_per_load, L.ROWS_PROCESSED_PER_LOAD_SQL),
    "ledger_backfill_days": (D.ledger_backfill_days, D.LEDGER_BACKFILL_DAYS_SQL),
    "ledger_partition_replay": (D.ledger_partition_replay, D.LEDGER_PARTITION_REPLAY_SQL),
    "ledger_upsert_replay": (L.ledger_upsert_replay, L.LEDGER_UPSERT_REPLAY_SQL),
    "load_change_summary": (L.load_change_summary, L.LOAD_CHANGE_SUMMARY_SQL),
    "sql_scan": (L.sql_scan, L.SQL_SCAN_SQL),
    "sql_scan_params": (L.sql_scan_params, L.SQL_SCAN_PARAMS_SQL),
    "rollup_load": (L.rollup_load, L.ROLLUP_LOAD_SQL),
    "tag_agg": (S.tag_agg, S.TAG_AGG_SQL),
    "time_bucket_agg": (S.time_bucket_agg, S.TIME_BUCKET_AGG_SQL),
    "late_arrivals_daily": (S.late_arrivals_daily, S.LATE_ARRIVALS_DAILY_SQL),
    "hourly_sensor_rollup_upsert": (S.hourly_sensor_rollup_upsert, S.HOURLY_SENSOR_ROLLUP_UPSERT_SQL),
    "sensor_daily_rollup_refresh": (S.sensor_daily_rollup_refresh, S.SENSOR_DAILY_ROLLUP_REFRESH_SQL),
    "events_daily_rollup_refresh": (S.events_daily_rollup_refresh, S.EVENTS_DAILY_ROLLUP_REFRESH_SQL),
    "measurement_dedupe": (S.measurement_dedupe, S.MEASUREMENT_DEDUPE_SQL),
    "backfill_months": (D.backfill_months, D.BACKFILL_MONTHS_SQL),
    "address_history": (H.address_history, H.ADDRESS_HISTORY_SQL),
    "ledger_city_rollup": (H.ledger_city_rollup, H.LEDGER_CITY_ROLLUP_SQL),
    "ledger_rollup_maintain": (M.ledger_rollup_maintain, M.LEDGER_ROLLUP_MAINTAIN_SQL),
    "sensor_rollup_catch_up": (B.sensor_rollup_catch_up, B.SENSOR_ROLLUP_CATCH_UP_SQL),
    "ledger_replay_per_load": (T.ledger_replay_per_load, T.LEDGER_REPLAY_PER_LOAD_SQL),
    "ledger_load_reconciliation": (T.ledger_load_reconciliation, T.LEDGER_LOAD_RECONCILIATION_SQL),
    "account_balance_monthly": (K.account_balance_monthly, K.ACCOUNT_BALANCE_MONTHLY_SQL),
    "sales_monthly_mart": (K.sales_monthly_mart, K.SALES_MONTHLY_MART_SQL),
    "event_sessions_load": (E.event_sessions_load, E.EVENT_SESSIONS_LOAD_SQL),
    "worker_load_hourly": (W.worker_load_hourly, W.WORKER_LOAD_HOURLY_SQL),
    "zip5": (A.clean_zip, A.ZIP5_SQL),
    "is_numeric": (A.numeric_flags, A.IS_NUMERIC_SQL),
    "map_to_null": (A.map_sentinels, A.MAP_TO_NULL_SQL),
}

ORACLE_SQL = {name: sql for name, (_, sql) in ORACLE_CASES.items()}
