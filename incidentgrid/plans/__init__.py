"""Query plans: dashboard answers over the marts, loads, refresh and reports."""
