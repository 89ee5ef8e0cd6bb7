"""Individual load steps applied to whole tables, for debugging why a row was or was not loaded."""
