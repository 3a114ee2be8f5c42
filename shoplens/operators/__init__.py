"""Lazy DataFrame operators over the clean behavior log.

Each operator takes the clean log (or a result derived from it) and returns a
DataFrame; nothing is collected to the driver.
"""
