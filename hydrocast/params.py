"""Processing parameters: names, defaults and validation rules.

A cruise's ``config.toml`` may set any of these; an absent key takes its
default.  The values below are the documented processing defaults.
"""

# Default value of every processing parameter, in the order they are documented.
DEFAULTS = {
    "MIN_DEPTH_FLOOR": 5.0,
    "LOOP_MIN_VELOCITY": 0.25,
    "SOAK_WINDOW_SIZE": 20.0,
    "CTM_ALPHA": 0.04,
    "CTM_TAU": 8.0,
    "LPF_TIME_CONSTANT": 0.5,
    "ALIGN_OXY_SHIFT": 20.0,
    "ALIGN_TEMP_SHIFT": 0.0,
    "T68_CONVERSION": 1.00024,
    "SAL_OFFSET": 0.0,
    "PH_DRIFT": 0.0,
    "O2_BOOST_RATIO": 1.0,
    "CHL_SLOPE": 1.0,
    "CHL_OFFSET": 0.0,
    "WILD_STD_PASS1": 2.0,
    "WILD_STD_PASS2": 20.0,
    "WILD_SCANS_PER_BLOCK": 100.0,
    "WILD_DISTANCE_TO_MEAN": 0.0,
    "QC_VELOCITY": 1.2,
    "BIN_SIZE_METERS": 1.0,
}

# Validation rules: parameter -> rule text.  '> 0' and '>= 0' compare the
# number; 'integer >= 1' compares the number truncated toward zero.
RULES = {
    "LPF_TIME_CONSTANT": "> 0",
    "CTM_ALPHA": "> 0",
    "CTM_TAU": "> 0",
    "O2_BOOST_RATIO": "> 0",
    "QC_VELOCITY": "> 0",
    "BIN_SIZE_METERS": "> 0",
    "LOOP_MIN_VELOCITY": "> 0",
    "MIN_DEPTH_FLOOR": "> 0",
    "WILD_STD_PASS1": "> 0",
    "WILD_STD_PASS2": "> 0",
    "ALIGN_OXY_SHIFT": ">= 0",
    "WILD_DISTANCE_TO_MEAN": ">= 0",
    "SOAK_WINDOW_SIZE": "integer >= 1",
    "WILD_SCANS_PER_BLOCK": "integer >= 1",
}

PARAM_COLUMNS = [k.lower() for k in DEFAULTS]
