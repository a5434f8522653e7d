if(
    seller_key BETWEEN 2622 AND 2626,
    'PL',
    MAP {'Platform': 'MDS', 'Seller': 'FDS', 'OCF': 'OCF'}[shipping_by]
)
