"""Sensor calibration equations as Spark column expressions.

Each function takes the raw reading and a struct column of the sensor's
coefficients (as produced by ``sources.calibration.calibration_table``) and
returns a physical value.  Any NULL input or coefficient gives NULL, and
so does a zero denominator; nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrocast.functions.expr import col, poly, safe_div

# micromoles of O2 per millilitre of gas at STP: converts mL/L to umol/L.
OXYGEN_ML_TO_UMOL = 44.660


def temperature_its90(counts: Column | str, coef: Column | str) -> Column:
    """Thermistor counts -> ITS-90 degrees C via the thermistor resistance."""
    k = col(coef)
    mv = (col(counts) - 524288) / 1.6e7
    r = safe_div(2.9e9 * mv + 1.024e8, 2.048e4 - 2e5 * mv)
    ln_r = F.when(r > 0, F.log(r))
    return safe_div(F.lit(1.0), poly(ln_r, k["a0"], k["a1"], k["a2"], k["a3"])) - 273.15


def pressure_dbar(counts: Column | str, temp_volts: Column | str, coef: Column | str) -> Column:
    """Strain-gauge counts and its temperature volts -> decibars."""
    k = col(coef)
    u = poly(col(temp_volts), k["ptempa0"], k["ptempa1"], k["ptempa2"])
    n = safe_div((col(counts) - poly(u, k["ptca0"], k["ptca1"], k["ptca2"])) * k["ptcb0"],
                 poly(u, k["ptcb0"], k["ptcb1"], k["ptcb2"]))
    return (poly(n, k["pa0"], k["pa1"], k["pa2"]) - 14.7) * 0.689476


def conductivity_s_m(freq_hz: Column | str, temp_c: Column | str, pres_dbar: Column | str,
                     coef: Column | str) -> Column:
    """Cell frequency (Hz) with temperature and pressure -> siemens per metre."""
    k = col(coef)
    t = col(temp_c)
    f = col(freq_hz) * F.sqrt(1.0 + k["wbotc"] * t) / 1000.0
    num = k["g"] + (k["h"] + (k["i"] + k["j"] * f) * f) * f * f
    return safe_div(num, 1.0 + k["ctcor"] * t + k["cpcor"] * col(pres_dbar))


def ph_units(volts: Column | str, temp_c: Column | str, coef: Column | str) -> Column:
    """pH electrode volts and temperature -> pH."""
    k = col(coef)
    return 7.0 + safe_div(col(volts) - k["offset"], 1.98416e-4 * (col(temp_c) + 273.15) * k["slope"])


def chlorophyll_ug_l(volts: Column | str, coef: Column | str) -> Column:
    """Fluorometer volts -> chlorophyll (ug/L): scale x (volts - dark volts)."""
    k = col(coef)
    return k["scale_factor"] * (col(volts) - k["vblank"])


def oxygen_ml_l(volts_corrected: Column | str, dvdt: Column | str, temp_c: Column | str,
                pres_dbar: Column | str, solubility_ml_l: Column | str, coef: Column | str) -> Column:
    """Membrane-oxygen sensor equation: (corrected volts + tau x dV/dt) scaled by
    Soc, the solubility and the temperature and pressure terms, in mL/L.
    ``volts_corrected`` already includes the voltage offset."""
    k = col(coef)
    t, p = col(temp_c), col(pres_dbar)
    tau = k["tau20"] * F.exp(k["d1"] * p + k["d2"] * (t - 20.0))
    return (k["soc"] * (col(volts_corrected) + tau * col(dvdt)) * col(solubility_ml_l)
            * poly(t, 1.0, k["a"], k["b"], k["c"]) * F.exp(safe_div(k["e"] * p, t + 273.15)))
