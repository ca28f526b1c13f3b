"""Jobs that write the four reports as CSV files, keep those files up to date and read them back."""
