-- Distinct cruises of the stored profiles.
SELECT DISTINCT cruise_id FROM profile_bins
