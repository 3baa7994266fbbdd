"""Recorder channel headers and the column names the library gives them."""

from __future__ import annotations

# Recorder header -> sample-table column, in the order of the sample table.
CHANNELS = {
    "DMU INTERNAL FLIGHT PHASE": "phase",
    "COMPUTED AIRSPEED CAPT": "ias_capt",
    "COMPUTED AIRSPEED F/O": "ias_fo",
    "COMPUTED AIRSPEED ADC1": "ias_adc1",
    "CORRECTED AIRSPEED": "corrected_airspeed",
    "True air speed computed": "true_airspeed",
    "Ground speed corrected": "ground_speed",
    "TOTAL AIR TEMPERATURE": "total_air_temperature",
    "STATIC AIR TEMPERATURE SAT CAPT": "sat_capt",
    "STATIC AIR TEMPERATURE SAT F/O": "sat_fo",
    "AOA FROM IRS 1": "aoa_irs1",
    "NORMAL ACCELERATION SYS. 1": "normal_acceleration_1",
    "Head wind computed": "head_wind",
    "Tail wind computed": "tail_wind",
    "Cross wind computed": "cross_wind",
}

# Headers a raw file must carry to be processed at all.
REQUIRED_HEADERS = ["DMU INTERNAL FLIGHT PHASE", "COMPUTED AIRSPEED CAPT", "COMPUTED AIRSPEED F/O"]

# Cell texts that mean "no value" and are filled from the previous row.
MISSING_TOKENS = ["", "NA", "NaN"]

# The fifteen channels of the labelled training samples, in table order.
TRAINING_CHANNELS = [
    "ground_speed_corrected", "corrected_airspeed", "true_airspeed_computed",
    "total_air_temperature", "sat_capt", "sat_fo", "ias_adc1", "aoa_irs1", "ias_capt", "ias_fo",
    "normal_acceleration_1", "head_wind", "tail_wind", "cross_wind", "ias_capt_minus_fo",
]

SAMPLE_CHANNELS = [c for c in CHANNELS.values() if c != "phase"]
