"""Web shop orders: cleaning, revenue, cohorts and customer segments."""
