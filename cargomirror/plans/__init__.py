"""Definitions of the ten document groups and the DataFrame queries behind their loads."""
