"""Product data: fetched catalog listings and flat price lists."""
