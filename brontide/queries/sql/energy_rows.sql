SELECT ts_date AS timestamp, energy FROM energy_series
