-- uses: export_source, cleaned_output
FROM cleaned_output
WHERE contains(product_name, 'Gift-Coupon') IS NOT TRUE
    AND contains(product_category, 'Service-Bathclub') IS NOT TRUE
