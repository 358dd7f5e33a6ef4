"""Customer review analytics for orders, products, categories and sellers."""
