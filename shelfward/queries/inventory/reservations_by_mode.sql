SELECT {shop_site(to_warehouse)} AS shop_site, msku,
    {total(if(lookup_value = '快递', qty, 0))} AS reserved_express,
    {total(if(lookup_value = '空运', qty, 0))} AS reserved_air,
    {total(if(lookup_value = '海运', qty, 0))} AS reserved_sea,
    {total(if(lookup_value = 'FBA自提物流', qty, 0))} AS reserved_self_pickup,
    {total(if(pick_status = '已拣货' AND contains(to_warehouse, 'FBA'), qty, 0))} AS reserved_picked
FROM transfer_lines
LEFT JOIN setting_lookups ON sheet = 'modes' AND lookup_key = method
WHERE approval = '审核通过' AND dispatch_status = '未出库'
    AND to_warehouse IS NOT NULL AND msku IS NOT NULL
GROUP BY ALL
