"""Dashboard queries on the gold marts. Result rows are numbered in display order."""
