"""Jobs for tax withheld from payments by withholding agents."""
