-- Distinct station positions; no station is chosen by default.
SELECT DISTINCT cruise_id, station_id, lat, lon, FALSE AS is_selected FROM profile_bins
