"""The cleaning chain gives the same scans whether the thermal-mass
correction runs in the ingest stage or in its own stage."""

from __future__ import annotations

from hydrocast.plans import cleaning, ingest
from hydrocast.sources import hex as hx
from hydrocast.tables import read_table
from tests.compare import assert_same_bag


def test_fused_and_separate_thermal_mass_agree(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    lines = read_table(spark, base, "hex_lines")
    stations = ingest.station_table(lines, read_table(spark, base, "station_logs"))
    cals = read_table(spark, base, "calibrations")
    params = cleaning.parameter_dimension(read_table(spark, base, "cruise_configs"))
    decoded = hx.decoded_scans(lines, keep_header=True)
    fused = cleaning.scan_cleaning(
        ingest.calibrated_scans(decoded, stations, cals, station_columns=False, params=params), params=params)
    separate = cleaning.scan_cleaning(
        ingest.calibrated_scans(decoded, stations, cals, station_columns=False), params=params)
    cols = ["cruise_id", "file_key", "scan_idx", "seq", "is_soak", "qc_flag", "cond_final", "SP", "theta", "rho",
            "o2_final", "ph_final", "chl_final", "in_situ_temp"]
    assert fused.count() > 0
    assert_same_bag(fused.select(*cols), separate.select(*cols).toPandas(), rel=1e-12)
