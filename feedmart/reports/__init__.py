"""Reports on volume, value and service levels.

Inquiry-level reports use the latest landed line for each inquiry; the others count every line.
"""
