"""Column catalogs of the readings table and its inputs.

The readings table holds one row per site and poll: two three-phase meters
(1 = heat pump, 2 = household), six probe temperatures and the deltas the
collector recorded against its previous poll.
"""

from pyspark.sql import types as T

# Meter quantities in register order, as the readings columns list them.
METER_QUANTITIES = [
    "frequency",
    "l1_voltage", "l2_voltage", "l3_voltage",
    "l1_current", "l2_current", "l3_current",
    "total_power", "l1_power", "l2_power", "l3_power",
    "total_energy", "l1_energy", "l2_energy", "l3_energy",
]

METERS = [1, 2]

# The six probe temperatures, in readings column order.
TEMPERATURES = [
    "outdoor_temp", "flow_temp", "return_temp",
    "hot_water_temp", "circ_return_temp", "boiler_room_temp",
]

DELTAS = ["delta_time", "delta_total_energy_1", "delta_total_energy_2"]

METER_COLUMNS = [f"{q}_{m}" for q in METER_QUANTITIES for m in METERS]
ENERGY_COUNTERS = [f"{q}_{m}" for m in METERS
                   for q in ("total_energy", "l1_energy", "l2_energy", "l3_energy")]
WIDE_SIGNALS = METER_COLUMNS + TEMPERATURES
READINGS_COLUMNS = ["site_id", "time"] + WIDE_SIGNALS + DELTAS

# The seven signals of the overview's current-values panel.
CURRENT_SIGNALS = [
    "outdoor_temp", "flow_temp", "return_temp", "frequency_1",
    "l1_voltage_1", "hot_water_temp", "circ_return_temp",
]

READINGS_SCHEMA = T.StructType(
    [T.StructField("site_id", T.LongType(), False),
     T.StructField("time", T.TimestampType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in WIDE_SIGNALS + DELTAS]
)
