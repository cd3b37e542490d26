"""Jobs for the person register, the due date calendar and taxpayer profiles."""
