SELECT sku,
    unnest(['CA', 'DE', 'JP', 'UK', 'US', 'TK本地仓', '共享']) AS pool_site,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS pool_order,
    unnest([pool_ca, pool_de, pool_jp, pool_uk, pool_us, pool_tk, pool_shared]) AS pool
FROM local_stock_pools
