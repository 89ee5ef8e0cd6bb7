"""Business reports. They apply the same rules as the loads, so results reflect what a full load would store."""
